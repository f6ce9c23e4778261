"""Sequential reference implementation of the INSERT script parser and loader, used to verify the Spark jobs."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

from staymart.sources.schema import TABLES

_TOKEN = re.compile(
    r"'[^']*(?:''[^']*)*'|-?[0-9]+(?:\.[0-9]+)?(?![A-Za-z0-9_])|[A-Za-z0-9_]+|[^ \t]"
)
_BY_SCRIPT_NAME = {table.script_name: table for table in TABLES.values()}


def is_insert(text):
    return [token.upper() for token in _TOKEN.findall(text)[:1]] == ["INSERT"]


def parse(text):
    """Parse an INSERT line into its table name and a list of (column, literal type, value), or None if malformed."""
    tokens = _TOKEN.findall(text)[::-1]

    def consume(pattern):
        if not tokens or not re.fullmatch(
            pattern, tokens[-1], re.IGNORECASE | re.ASCII | re.DOTALL
        ):
            raise SyntaxError(pattern)
        return tokens.pop()

    def parse_list(parse_item):
        consume(r"\(")
        items = [parse_item()]
        while consume(r"[,)]") == ",":
            items.append(parse_item())
        return items

    def parse_literal():
        token = consume(r"null|to_date|'.*'|-?\d+(\.\d+)?")
        if token.lower() == "to_date":
            parts = [
                consume(pattern)
                for pattern in (r"\(", r"'\d{4}-\d\d-\d\d'", ",", "'YYYY-MM-DD'", r"\)")
            ]
            return "date", parts[1][1:-1]
        if token.lower() == "null":
            return "null", None
        return (
            ("text", token[1:-1].replace("''", "'"))
            if token[0] == "'"
            else ("number", token)
        )

    try:
        _, _, table_name = consume("insert"), consume("into"), consume(r"\w+").lower()
        columns = parse_list(lambda: consume(r"\w+").lower())
        _, values, _ = consume("values"), parse_list(parse_literal), consume(";")
    except SyntaxError:
        return None
    if tokens or len(columns) != len(values):
        return None
    return table_name, [(column, *value) for column, value in zip(columns, values)]


def load(lines):
    """Return each INSERT line's (table name, outcome) keyed by line ID, and the loaded rows for each table."""
    outcomes = {}
    candidates = {name: [] for name in TABLES}
    for line_id, text in sorted(
        (line["line_id"], line["line_text"])
        for line in lines
        if is_insert(line["line_text"])
    ):
        name, values = parse(text) or (None, [])
        table, literals = _BY_SCRIPT_NAME.get(name), {
            column: value for column, *value in values
        }
        if (
            table is None
            or len(literals) < len(values)
            or not literals.keys() <= table.columns.keys()
        ):
            outcomes[line_id] = (name, "unknown_name" if name else "malformed")
            continue
        try:
            row = {
                field.name: _convert(field, *literals.get(field.name, ("null", None)))
                for field in table.fields
            }
            candidates[table.name].append((line_id, row))
        except ValueError:
            outcomes[line_id] = (name, "bad_value")

    loaded = {name: [] for name in TABLES}
    for table in TABLES.values():
        parent_keys = {
            field.name: {row[field.name] for row in loaded[field.parent]}
            for field in table.foreign_keys
        }
        seen_keys = set()
        for line_id, row in candidates[table.name]:
            outcome = _validate_row(table, row, parent_keys, seen_keys)
            outcomes[line_id] = (table.script_name, outcome)
            loaded[table.name] += [row] * (outcome == "loaded")
    return outcomes, loaded


def _validate_row(table, row, parent_keys, seen_keys):
    if any(row[name] not in keys for name, keys in parent_keys.items()):
        return "orphan"
    unique_keys = [("duplicate_key", *(row[name] for name in table.key))]
    unique_keys += [
        ("duplicate_unique", row[field.name])
        for field in table.fields
        if field.unique and row[field.name]
    ]
    for unique_key in unique_keys:
        if unique_key in seen_keys:
            return unique_key[0]
        seen_keys.add(unique_key)
    return "loaded"


def _convert(field, literal_type, value):
    if not value:
        _require(not field.required)
        return None
    if field.type == "string":
        _require(
            literal_type == "text"
            and len(value) <= field.size
            and (not field.allowed or value in field.allowed)
        )
        return value
    if field.type in ("date", "timestamp_ntz"):
        _require(literal_type == "date")
        return (date if field.type == "date" else datetime).fromisoformat(value)
    _require(literal_type == "number")
    precision, scale = map(int, re.findall(r"\d+", field.type) or (field.size, 0))
    number = Context(prec=999, rounding=ROUND_HALF_UP).quantize(
        Decimal(value), Decimal(1).scaleb(-scale)
    )
    _require(abs(number) < 10 ** (precision - scale))
    _require(not field.bounds or field.bounds[0] <= number <= field.bounds[1])
    return number if scale else int(number)


def _require(condition):
    if not condition:
        raise ValueError

"""A small source dataset covering the edge cases an extract may contain. All names and contact details are synthetic.

Keys are skewed: a third of the transactions belong to one guest, room, booking and service. IDs include negative,
zero and very large values, whole years are missing, snapshots skip dates, and timestamps fall on day, year and
tolerance boundaries.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from staymart.sources.schema import PAYMENT_METHODS, ROOM_TYPES, SERVICE_TYPES
from tests.support.odd_script import EDGE_CASE_SCRIPT

MICROSECOND = timedelta(microseconds=1)
DAY = timedelta(days=1)

PLACES = [
    "Norland",
    "NORLAND",
    "norland ",
    " ",
    "",
    "Ñuåra",
    "ñuåra",
    "Вельда",
    "N/A",
    "n/a",
    "Unknown",
    "𝒜" * 101,
]
PRICES = [
    Decimal(text)
    for text in (
        "0",
        "0.01",
        "0.10",
        "0.30",
        "99.99",
        "100",
        "100",
        "250.50",
        "-20",
        "999999.99",
    )
]
COLUMN_CHOICES = {
    "first_name": ["Ana", "Bo", "", " ", "x" * 51],
    "last_name": ["O'Vale", "Lum", ""],
    "city": ["Balby", "Mödru", "", "y" * 101],
    "region": [None, None, *PLACES],
    "state": PLACES,
    "country": PLACES,
    "postal_code": ["00123", ""],
    "rating": [None, *map(Decimal, ("4.0", "4.0", "4.0", "4.5", "0.0", "5.5", "-1.0"))],
    "room_type": [*ROOM_TYPES, "", "", "suite", "Unknown"],
    "bed_count": [1, 2, 2, 2, 100, -100],
    "price": PRICES,
    "description": [None, "", "z" * 300],
    "service_name": ["Spa", "spa", "Gym", "Zumba", "Élan", "ｚ", "𝒜", ""],
    "service_price": PRICES,
    "service_type": [*SERVICE_TYPES, *SERVICE_TYPES[:4], "", "dining", "Dining "],
}
CONTACT_COLUMNS = [
    "email",
    "phone",
    "city",
    "region",
    "state",
    "country",
    "postal_code",
]
MASTER_TABLE_SPECS = {
    "hotel": (16, ["rating", *CONTACT_COLUMNS]),
    "guest": (80, ["first_name", "last_name", *CONTACT_COLUMNS]),
    "room": (50, ["room_type", "bed_count", "price", "hotel_id"]),
    "service": (
        50,
        ["description", "service_name", "service_price", "service_type", "hotel_id"],
    ),
}
SNAPSHOT_DATES = [date(2021, 12, 31), date(2023, 6, 30), date(2024, 12, 31)]
BUSY_DAYS = [
    *(
        datetime(year, 1, 1)
        for year in (2007, 2010, 2013, 2023, 2024, 2025, 2026, 2028)
    ),
    *(datetime(year, 9, 1) for year in (2016, 2022, 2023, 2024, 2025)),
    datetime(2018, 11, 4),
    datetime(2024, 2, 29),
]


def generate_edge_case_tables(seed=0):
    rng = random.Random(seed)
    sizes = {
        **{name: size for name, (size, _) in MASTER_TABLE_SPECS.items()},
        "booking": 500,
    }
    ids = {
        name: [7, 0, -3, 2**33, 10**12, *range(10, size + 5)]
        for name, size in sizes.items()
    }

    def sample_skewed_id(name):
        return ids[name][0] if rng.random() < 1 / 3 else rng.choice([*ids[name], 9999])

    def sample_value(column):
        if column == "hotel_id":
            return sample_skewed_id("hotel")
        number = rng.randrange(60)
        if column == "email":
            return rng.choice(
                [
                    None,
                    "",
                    " ",
                    f"é{number}@mail.example",
                    f" É{number}@MAIL.example ",
                    f"99{number}",
                ]
            )
        if column == "phone":
            return rng.choice(
                [
                    "",
                    "000-000",
                    "none",
                    f"+99 {number}",
                    f"(99){number}",
                    f"099{number}",
                    "1" * 26,
                ]
            )
        return rng.choice(COLUMN_CHOICES[column])

    def sample_timestamp():
        time_of_day = rng.choice(
            [timedelta(0), timedelta(0), MICROSECOND, DAY / 2, DAY - MICROSECOND]
        )
        return rng.choice(BUSY_DAYS) + rng.randrange(-4, 5) * DAY + time_of_day

    tables = {}
    for name, (_, columns) in MASTER_TABLE_SPECS.items():
        rows = [
            {f"{name}_id": key, **{column: sample_value(column) for column in columns}}
            for key in ids[name]
        ]
        tables[f"{name}_snapshot"] = []
        for snapshot_date in [*SNAPSHOT_DATES, None]:
            rows = [
                {
                    **row,
                    **{
                        column: sample_value(column)
                        for column in columns
                        if rng.random() < 0.25
                    },
                }
                for row in rows
            ]
            rows[0].update({"hotel_id": ids["hotel"][0], "price": Decimal("80.25")})
            sampled_rows = [rows[0], *(row for row in rows[1:] if rng.random() < 0.88)]
            if snapshot_date is None:
                tables[name] = sampled_rows
            elif (name, snapshot_date) != ("hotel", SNAPSHOT_DATES[1]):
                tables[f"{name}_snapshot"] += [
                    {**row, "snapshot_date": snapshot_date} for row in sampled_rows
                ]

    booking_entered_at = {key: sample_timestamp() for key in [*ids["booking"], 9999]}
    tables["booking"] = [
        {
            "booking_id": key,
            "total_price": rng.choice(PRICES),
            "payment_method": rng.choice([*PAYMENT_METHODS, "", "cash", "Unknown"]),
            "payment_date": sample_timestamp().date()
            - rng.choice([0, 0, 7, 30, 90, 180]) * DAY,
            "guest_id": (
                ids["guest"][0]
                if key == ids["booking"][0]
                else sample_skewed_id("guest")
            ),
            "entered_at": booking_entered_at[key],
        }
        for key in ids["booking"]
    ]
    booking_details = [
        {
            "booking_id": booking_id,
            "room_id": room_id,
            "duration_days": rng.choice(
                [-2, 0, 1, 1, 1, 2, 3, 3, 3, 5, 31, 1000 if rng.random() < 0.1 else 70]
            ),
            "checkin_date": sample_timestamp(),
            "entered_at": booking_entered_at[booking_id]
            + rng.choice([1, -1])
            * rng.choice([MICROSECOND, DAY, DAY + MICROSECOND, 400 * DAY]),
        }
        for booking_id, room_id in sorted(
            {
                (sample_skewed_id("booking"), sample_skewed_id("room"))
                for _ in range(1100)
            }
        )
    ]
    guest_services = [
        {
            "guest_id": guest_id,
            "service_id": service_id,
            "usage_date": usage_date,
            "quantity": rng.choice([0, 1, 1, 3, -1, 1000]),
            "total_amount": rng.choice(PRICES),
            "entered_at": rng.choice([usage_date, usage_date, sample_timestamp()]),
        }
        for guest_id, service_id, usage_date in sorted(
            {
                (
                    sample_skewed_id("guest"),
                    sample_skewed_id("service"),
                    sample_timestamp(),
                )
                for _ in range(1500)
            }
        )
    ]
    for name, rows in (
        ("booking_detail", booking_details),
        ("guest_service", guest_services),
    ):
        tables[name] = [*rows, *rng.choices(rows, k=60), *[rows[len(rows) // 2]] * 300]
        rng.shuffle(tables[name])
    tables["insert_script"] = [
        {"line_id": 3 * i - 5, "line_text": text}
        for i, text in enumerate(EDGE_CASE_SCRIPT)
    ]
    rng.shuffle(tables["insert_script"])
    return tables

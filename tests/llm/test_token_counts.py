import os
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from staymart.llm.token_counts import with_token_counts
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, sort_rows, prose

TEXT_FRAGMENTS = [
    *"aZ9é中.,' ▁\n\r\t\u00a0\u2003\u3000\u0301",
    " ",
    " ",
    "  ",
    "'s",
    "word",
    "<s>",
    "<|endoftext|>",
    "😀",
]


def make_reference_token_counter(tokenizer_name):
    path = str(Path(os.environ["TOKENIZER_DIR"], tokenizer_name))
    if tokenizer_name.endswith(".model"):
        tokenizer = SentencePieceProcessor(model_file=path)
        return lambda text: len(tokenizer.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
@pytest.mark.parametrize(
    "sizes",
    [{}, {"segment_bytes": 1, "batch_bytes": 300}],
    ids=["usual", "cut_everywhere"],
)
def test_counts_match_unsegmented_tokenization(spark, rng, name, sizes):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 5000),
        *("".join(rng.choices(TEXT_FRAGMENTS, k=80)) for _ in range(300)),
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    count_tokens = make_reference_token_counter(name)
    result_df = with_token_counts(
        documents(spark, rows, ["n_tokens", "n_bytes"]), name, **sizes
    )
    expected = [
        (doc_id, len((text or "").encode()), count_tokens(text or ""))
        for doc_id, text in rows
    ]
    assert sort_rows(
        result_df.select("doc_id", "n_bytes", "n_tokens").collect()
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        with_token_counts(documents(spark, []), "piece_bpe_32k.model").collect() == []
    )


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="neither"):
        with_token_counts(documents(spark, []), "vocabulary.txt")

"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter
from functools import cache

from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from spotgauge.llm.tokenizing import tokenizer_path
from spotgauge.settings import BROADCAST_BYTES, SLICE_ROWS

# Force the query plans used on large data: disable broadcasts and split every sizeable group.
LARGE_DATA_CONF = {
    BROADCAST_BYTES.key: -1,
    SLICE_ROWS.key: 8,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "row_key document key hash score size position range content fingerprint queue ids host label _place _salt"
).split()

FOOTER = "Subscribe to our weekly newsletter"
_STOP_WORDS = "the a is of and".split()
_SYLLABLES = "ka lo mi ren tus pa vel dor sé üb".split()


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate sentences of synthetic words mixed with real stop words, a few sentences per line."""
    rng, parts = random.Random(seed), []
    for _ in range(num_words):
        word = (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [30, 3, 2, 1])[0])
    return "".join(parts).strip().capitalize()


def make_document_rows(
    id_text_pairs: list[tuple[int | None, str | None]],
) -> list[tuple]:
    """Build rows for the documents table from (id, text) pairs."""
    sources = ("web", "web", "books", "news", None)
    return [
        (
            doc_id,
            text,
            text and "en",
            sources[(doc_id or 0) % 5],
            None if text is None else len(text),
        )
        for doc_id, text in id_text_pairs
    ]


@cache
def odd_rows() -> list[tuple]:
    """Return normal documents plus null, empty, blank, very long and duplicate texts, and null and duplicate ids."""
    long_text = generate_text(99, 30_000)
    return make_document_rows(
        [
            *((100 + i, generate_text(i, 20 + 7 * i)) for i in range(30)),
            *(
                (
                    200 + i,
                    f"{generate_text(50 + i)}\n \t{FOOTER.upper() if i else FOOTER}\r",
                )
                for i in range(4)
            ),
            *((300 + i, generate_text(7, 69)) for i in range(25)),
            *(
                (1, None),
                (2, ""),
                (3, " \n\t"),
                (4, "\n"),
                (5, "word"),
                (6, "?!"),
                (-7, "Two WORDS"),
            ),
            *(
                (8, "É é     漢字 😀 İ <|endoftext|> end"),
                (9, generate_text(3, 41).replace(" ", " \t ")),
            ),
            *((10, long_text), (2**63 - 1, long_text + " more")),
            *(
                (11, generate_text(60)),
                (11, generate_text(60)),
                (11, generate_text(61)),
            ),
            *(
                (None, generate_text(62)),
                (None, generate_text(62)),
                (None, generate_text(1, 27)),
                (None, None),
                (None, FOOTER),
            ),
        ]
    )


def to_multiset(data: DataFrame | list, *columns: str) -> Counter:
    """Return the rows, or selected DataFrame columns, as a multiset for order-independent comparison."""
    rows = (
        data.select(*columns or "*").collect() if isinstance(data, DataFrame) else data
    )
    return Counter(map(tuple, rows))


def assert_documents(actual: DataFrame, expected: list[tuple]) -> None:
    """Assert that `actual` has the expected document rows and that `CLASHING_COLUMNS` are unchanged."""
    assert actual.columns[5:] == CLASHING_COLUMNS
    assert to_multiset(actual) == to_multiset(
        [(*row, *(f"own {name}" for name in CLASHING_COLUMNS)) for row in expected]
    )


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Encode the full text directly with the tokenizer and append the EOS token id."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 2]

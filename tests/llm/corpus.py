"""Small test corpora. All texts, names and numbers in these tests are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from hypothesis import strategies as st

from tallyhouse.llm.tables import tokenizer_path
from tallyhouse.sources.datasets import table_path
from tests.support import make_df

# Extra columns whose names collide with the output and intermediate columns of the operators and their helpers.
CLASHING_COLUMNS = (
    "row key first count shard slot order spans item_ids n_hit n_tokens token_ids fingerprint "
    "tail_probability grade host part start end value list _salt _matched _row _block _place `a.b`"
).split()


def frame_with_clashing_columns(spark, rows, schema):
    """Create a DataFrame from the rows, adding every clashing column with the value "extra"."""
    extra_schema = ", ".join(f"{name} STRING" for name in CLASHING_COLUMNS)
    return make_df(
        spark,
        [(*row, *["extra"] * len(CLASHING_COLUMNS)) for row in rows],
        f"{schema}, {extra_schema}",
    )


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return frame_with_clashing_columns(spark, rows, "doc_id BIGINT, text STRING")


def prose(seed, words=60):
    """Generate synthetic text that is deterministic for a given seed."""
    choose = random.Random(seed).choices
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo".split()
    return " ".join("".join(choose(syllables, k=3)) for _ in range(words))


def read_sample_rows(data_dir, table_name, *columns):
    """Read the given columns of a Parquet table as a list of row tuples."""
    table = pq.read_table(table_path(data_dir, table_name), columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_tokenizer_json(name):
    return Path(tokenizer_path(name)).read_text(encoding="utf-8")


EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (4, "One"),
    (
        5,
        "It's 42°C in Zürich — ΟΔΥΣΣΕΥΣ İİ é 漢字かな 🙂🙃 x\x00\x1f<|endoftext|>they'RE  so\n\n far ",
    ),
    (6, "a twin"),
    (6, "a twin"),
    (7, "a twin"),
    (None, "no id at all"),
    (-8, prose(1, 40_000)),
    (9, "ab" * 3000),
]

# Fragments whose boundaries are most likely to expose bugs in splitting, normalisation and special tokens.
FRAGMENTS = [
    *"'srelAZ19 \n\t.!<|>Σİßé漢🙂̸̣́각 \u0085\x1c՘",
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|endof",
        "'re",
        "'ll",
        "   ",
        "there",
        "1234567",
    ],
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=40
).map("".join)

"""Small test corpora. All text is synthetic."""

import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import create_df

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally.
COLLIDING_COLUMNS = "row key count Score shard slot ticket lane words blob host findings signature label scan pool".split()


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghiklmnoprstu", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b"),
    (4, "One"),
    (5, "ÄÖÜ straße İstanbul 漢字 🧪 é J̌ no break space \x00nul\x1c"),
    (6, prose(6, 60_000)),
    (7, "again " * 30_000),
    (8, prose(8, 40)),
    (8, prose(8, 40)),
    (8, prose(9, 40)),
    (None, prose(10, 40)),
    (-(2**62), "!!! ... ---"),
    (11, "z" * 20_000),
]


def documents(spark, rows) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit(None if idx % 2 else name).cast("string")
            for idx, name in enumerate(COLLIDING_COLUMNS)
        }
    )


def sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER_ASCII)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

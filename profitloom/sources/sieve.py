"""Pre-filter a scan by a key set of any size, without a shuffle and entirely within the JVM."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.functions.sql import named_columns
from profitloom.sources.scratch import stage

BLOOM_FILTER_SETTING = "spark.profitloom.sieveWords"

_BITS_PER_KEY = 4
_MAX_RANGES = 64


class Sieve:
    """A Bloom filter over the keys in a DataFrame, broadcast to filter a scan.

    Spark injects runtime Bloom filters only for some joins, and only below a size threshold. This filter is a table of
    64-bit words, where each key sets a few bits in a single word. All-zero words are omitted, so the row count never
    exceeds the number of keys or ``spark.profitloom.sieveWords``. At the default of two million words, the false
    positive rate is 1 in 20,000 for one million keys and 1 in 200 for eight million.
    """

    def __init__(self, keys: DataFrame, key: Sequence[str]):
        num_words = int(keys.sparkSession.conf.get(BLOOM_FILTER_SETTING, str(1 << 21)))
        hash_expr = f"xxhash64({', '.join(key)})"
        self._word = f"pmod({hash_expr} >> {6 * _BITS_PER_KEY}, {num_words})"
        self._bits = " | ".join(
            f"shiftleft(1L, int(({hash_expr} >> {6 * n}) & 63))"
            for n in range(_BITS_PER_KEY)
        )
        self._words = stage(
            keys.groupBy(*named_columns(sieve_word=self._word)).agg(
                *named_columns(sieve_bits=f"bit_or({self._bits})")
            )
        )

    def sift(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus rare false positives. Key column types must match the filter's."""
        return self._joined(df, "left_semi")

    def rest(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``sift`` filters out, which are guaranteed not to match any key."""
        return self._joined(df, "left_anti")

    def mark(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean column indicating whether each row passes the filter."""
        return self._joined(df, "left").select(
            *df.columns, *named_columns(**{flag_column: "sieve_word IS NOT NULL"})
        )

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        might_contain = F.expr(
            f"{self._word} = sieve_word AND (({self._bits}) & ~sieve_bits) = 0"
        )
        return df.join(F.broadcast(self._words), might_contain, how)


def build_range_predicate(keys: DataFrame, column: str) -> str:
    """Build a file-skipping SQL predicate that covers all values of an integer column with up to a few dozen ranges."""
    values = keys.select(column).dropna()
    min_value, max_value = values.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return "false"
    ranges = values.groupBy(
        F.expr(f"{column} DIV {(max_value - min_value) // _MAX_RANGES + 1}")
    ).agg(F.min(column), F.max(column))
    return " OR ".join(
        (
            f"{column} = {lower}"
            if lower == upper
            else f"{column} BETWEEN {lower} AND {upper}"
        )
        for _, lower, upper in sorted(ranges.collect())
    )

"""A Bloom filter built from DataFrame operations, so rows that cannot match a key skip the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from askfolio.workspace import materialize

_MAX_WORDS = 1 << 19
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 3


class KeyFilter:
    """A Bloom filter over a key column, capped at 8 MB. More keys mean more false positives."""

    def __init__(self, keys: DataFrame, key: str):
        n_words = min(keys.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
        self._word_column = f"{key}_word"
        self._bits_column = f"{key}_bits"
        self._word = pmod(xxhash64(key), lit(n_words))
        bit_exprs = (
            f"shiftleft(1L, hash({key}, {salt}))" for salt in range(_BITS_PER_KEY)
        )
        self._bits = expr(" | ".join(bit_exprs))
        keys_by_word = keys.groupBy(self._word.alias(self._word_column))
        self._words = materialize(
            keys_by_word.agg(bit_or(self._bits).alias(self._bits_column)), "bloom"
        )

    def maybe_in(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return self._where(df, self._has_all_bits())

    def surely_not_in(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely absent, the complement of :meth:`maybe_in`."""
        return self._where(df, ~self._has_all_bits())

    def _has_all_bits(self) -> Column:
        return col(self._bits_column).bitwiseAND(self._bits).eqNullSafe(self._bits)

    def _where(self, df: DataFrame, condition: Column) -> DataFrame:
        indexed_df = df.withColumn(self._word_column, self._word)
        joined_df = indexed_df.join(broadcast(self._words), self._word_column, "left")
        return joined_df.filter(condition).drop(self._word_column, self._bits_column)

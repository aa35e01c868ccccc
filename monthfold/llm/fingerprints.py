"""Sequence fingerprints that can be combined without rereading the sequences.

A fingerprint is a struct of a sequence's `length` n and, in each of several independent lanes, the
polynomial hash of its items (Karp and Rabin, 1987). Fingerprints form a monoid under concatenation:

    (n, h) * (m, g) = (n + m, h + base**n * g)

The monoid is cancellative: if two sequences have the same fingerprint and the same last item, then
they also have the same fingerprint without that item.
"""

import random
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.functions.literals import literal_array
from monthfold.operators.ordered import add_window_aggregates, total


@dataclass(frozen=True)
class FingerprintMonoid:
    """Fingerprints of `lanes` independent hashes modulo a `prime` whose square fits a bigint."""

    lanes: int = 3
    prime: int = 2**31 - 1

    def identity(self) -> Column:
        """Return the fingerprint of the empty sequence."""
        return self._element(F.lit(0), [F.lit(0)] * self.lanes)

    def of_item(self, *fields: Column | str) -> Column:
        """Return the fingerprint of a single-item sequence."""
        hashes = (F.xxhash64(F.lit(lane), *fields) for lane in range(self.lanes))
        return self._element(F.lit(1), hashes)

    def product(self, left: Column, right: Column) -> Column:
        """Combine two fingerprints into the fingerprint of their concatenated sequences."""
        hashes = (
            left[f"h{lane}"] + self._shifted(right, lane, left["length"])
            for lane in range(self.lanes)
        )
        return self._element(left["length"] + right["length"], hashes)

    def running_products(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        order_cols: Sequence[str],
        item: Column,
        *,
        keys_like: DataFrame | None = None,
        **positions: Column,
    ) -> DataFrame:
        """Add a prefix fingerprint column for each name in `positions`.

        Each column holds the product of `item` from position 1 through the current row. Positions
        number a key's rows consecutively by `order_cols`; rows before position 1 get null. The
        product is computed as a running sum, so a very long sequence is distributed across tasks.
        """
        aggregates = {
            f"_{name}{lane}": total(
                F.when(position > 0, self._shifted(item, lane, position - 1))
            )
            for name, position in positions.items()
            for lane in range(self.lanes)
        }
        result_df = add_window_aggregates(
            df, key_cols, order_cols, keys_like=keys_like, **aggregates
        )
        for name, position in positions.items():
            sums = (F.col(f"_{name}{lane}") for lane in range(self.lanes))
            result_df = result_df.withColumn(
                name, F.when(position > 0, self._element(position, sums))
            )
        return result_df.drop(*aggregates)

    def _element(self, length: Column, hashes: Iterable[Column]) -> Column:
        residues = (F.pmod(value.cast("bigint"), self.prime) for value in hashes)
        lane_cols = (residue.alias(f"h{lane}") for lane, residue in enumerate(residues))
        return F.struct(length.cast("bigint").alias("length"), *lane_cols)

    def _shifted(self, fingerprint: Column, lane: int, offset: Column) -> Column:
        """Multiply a lane's hash by base**offset, using a power lookup table per exponent byte."""
        base = random.Random(lane).randrange(2, self.prime - 1)
        value = fingerprint[f"h{lane}"]
        exponent = F.pmod(offset, self.prime - 1).cast("int")
        for shift in range(0, self.prime.bit_length(), 8):
            powers = [pow(base, byte << shift, self.prime) for byte in range(256)]
            byte = F.shiftright(exponent, shift).bitwiseAND(255)
            value = value * F.get(literal_array(powers, "bigint"), byte) % self.prime
        return value

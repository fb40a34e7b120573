"""Surrogate key generation, and validation of the primary and foreign key constraints that files cannot enforce."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

from roadledger.sources.scratch import materialize
from roadledger.sources.store import Batch


class SurrogateKeys:
    """Generate 64-bit surrogate keys by hashing a natural key instead of using a sequence.

    Hash keys are deterministic, so facts can derive them without joining to the dimension. With billions of
    members, a few hash collisions are expected. ``settled`` and ``store`` detect them and return a generator of
    unique keys, which looks up only the reassigned members in ``exceptions``.
    """

    def __init__(
        self,
        natural_key: Sequence[str],
        hashed: Column | None = None,
        exceptions: DataFrame | None = None,
    ):
        self.natural_key = list(natural_key)
        self.hashed = xxhash64(*natural_key) if hashed is None else hashed
        self.exceptions = exceptions

    def add_to(self, df: DataFrame, *key_cols: str) -> DataFrame:
        """Set each of ``key_cols`` to the row's surrogate key."""
        if self.exceptions is None:
            return df.withColumns(dict.fromkeys(key_cols, self.hashed))
        joined = df.join(self.exceptions, self.natural_key, "left").select(
            *df.columns, "_exception"
        )
        return joined.withColumns(
            dict.fromkeys(key_cols, coalesce("_exception", self.hashed))
        ).drop("_exception")

    def settled(self, members: DataFrame, *precedence: str) -> "SurrogateKeys":
        """Resolve hash collisions in ``members``, a stored table with one row per non-null natural key.

        On a collision, the first member by ``precedence`` and natural key keeps the hash; the others are rehashed.
        """
        keys = self
        member = struct(*precedence, *self.natural_key)
        for attempt in count():
            keyed = keys.add_to(members.select(*precedence, *self.natural_key), "_key")
            collisions = (
                keyed.groupBy("_key").count().filter("count > 1").select("_key")
            )
            if collisions.isEmpty():
                return keys
            owners = (
                keyed.join(collisions, "_key")
                .groupBy("_key")
                .agg(F.min(member).alias("_owner"))
            )
            key = when(
                member != col("_owner"), xxhash64(lit(attempt), member)
            ).otherwise(col("_key"))
            rehashed = keyed.join(owners, "_key", "left").select(
                *self.natural_key, key.alias("_exception")
            )
            exceptions = materialize(
                rehashed.filter(col("_exception") != self.hashed), "key-exceptions"
            )
            keys = SurrogateKeys(self.natural_key, self.hashed, exceptions)

    def store(
        self, batch: Batch, table: str, members: DataFrame, *key_cols: str
    ) -> "SurrogateKeys":
        """Overwrite ``table`` with ``members`` and their surrogate keys, rewriting it only if hashes collide."""
        batch.replace(table, self.add_to(members, *key_cols))
        keys = self.settled(batch.read(table))
        if keys is not self:
            batch.replace(table, keys.add_to(batch.read(table), *key_cols))
        return keys

    def merge(
        self,
        batch: Batch,
        table: str,
        members: DataFrame,
        *key_cols: str,
        overwrite: bool
    ) -> "SurrogateKeys":
        """Insert new ``members``, and update existing ones if ``overwrite`` is set. Existing keys never change."""
        if not batch.count(table):
            return self.store(batch, table, members, *key_cols)
        stored = batch.read(table)
        members = materialize(
            (
                members
                if overwrite
                else members.join(stored, self.natural_key, "left_anti")
            ),
            "members",
        )
        key = col(key_cols[0])
        exceptions = stored.filter(key != self.hashed).select(
            *self.natural_key, key.alias("_exception")
        )
        new_members = members.join(stored, self.natural_key, "left_anti").select(
            *self.natural_key, lit(True)
        )
        all_members = stored.select(
            *self.natural_key, lit(False).alias("_is_new")
        ).union(new_members)
        keys = SurrogateKeys(
            self.natural_key, self.hashed, None if exceptions.isEmpty() else exceptions
        )
        keys = keys.settled(all_members, "_is_new")
        if overwrite:
            batch.replace(table, stored.join(members, self.natural_key, "left_anti"))
        batch.append(table, keys.add_to(members, *key_cols))
        return keys


def find_key_violations(
    df: DataFrame, primary_key: str, foreign_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per ``column_name``, ``problem`` and ``key_value``, with the affected row count in ``rows``.

    ``foreign_keys`` maps each column to a single-column DataFrame of parent keys. The problems are 'null',
    'duplicate' for a primary key, and 'dangling' or 'ambiguous' for a foreign key that matches zero or multiple
    parent rows. All keys must be integers.
    """

    def count_key_values(columns: Sequence[str]) -> DataFrame:
        values = df.select([col(name).cast("bigint") for name in columns])
        unpivoted = values.unpivot([], list(columns), "column_name", "key_value")
        return unpivoted.groupBy("column_name", "key_value").agg(
            F.count("*").alias("rows")
        )

    def select_violations(counts: DataFrame, problem: Column) -> DataFrame:
        labeled = counts.select(
            "column_name", problem.alias("problem"), "key_value", "rows"
        )
        return labeled.filter(col("problem").isNotNull())

    null_case = when(col("key_value").isNull(), "null")
    pk_counts = df.groupBy(col(primary_key).cast("bigint").alias("key_value")).agg(
        lit(primary_key).alias("column_name"), F.count("*").alias("rows")
    )
    violations = select_violations(
        pk_counts, null_case.when(col("rows") > 1, "duplicate")
    )
    if not foreign_keys:
        return violations

    parent_keys = (
        keys.toDF("key_value").withColumn("column_name", lit(name))
        for name, keys in foreign_keys.items()
    )
    parent_counts = (
        reduce(DataFrame.unionByName, parent_keys)
        .groupBy("column_name", "key_value")
        .count()
    )
    fk_counts = count_key_values(list(foreign_keys)).join(
        parent_counts, ["column_name", "key_value"], "left"
    )
    problem = null_case.when(col("count").isNull(), "dangling").when(
        col("count") > 1, "ambiguous"
    )
    return violations.unionByName(select_violations(fk_counts, problem))

"""ID resolution: source-system ids to employee codes, with a fallback.

Rows whose id has a mapping get the employee code; the others keep their
raw id, with ``NOT IN`` semantics: a single null mapping key empties the
fallback branch, and a null source id only survives an empty mapping.

Both branches come from one left outer join, so the input is scanned and
shuffled once.  The two guard facts about the mapping (is it empty, does it
hold a null key) are a one-row aggregate read back to the driver as
scalars; nothing but those two numbers leaves the cluster.  When the mapping
is small, adaptive execution turns the join into a broadcast from its
measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mapping_guards(mapping: DataFrame, key: str) -> tuple[int, int]:
    """(number of mapping rows, number with a null key)."""
    row = mapping.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(key).isNull()).alias("n_null")).first()
    return int(row["n"]), int(row["n_null"])


def unmapped_condition(source_key: Column, n_rows: int, n_null: int) -> Column:
    """Which unmatched rows ``NOT IN`` keeps, given the mapping's guard facts."""
    if n_null > 0:
        return F.lit(False)
    if n_rows == 0:
        return F.lit(True)
    return source_key.isNotNull()


def min_code_per_key(mapping: DataFrame, key: str, code: str = "new_e_code",
                     out_key: str = "_map_key", out_code: str = "_map_code") -> DataFrame:
    """One row per non-null key with its smallest non-null code (null if none)."""
    return (mapping.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias(out_key))
            .agg(F.min(code).alias(out_code)))


def resolve_ids(df: DataFrame, source_key: str, mapping: DataFrame, mapping_key: str,
                code: str = "new_e_code", *, one_code_per_key: bool,
                out_col: str = "employee_id", flag_col: str | None = "is_mapped",
                collation: str | None = None) -> DataFrame:
    """Label rows with their employee code, falling back to the raw id.

    one_code_per_key=True takes the smallest code per key, so repeated
    mapping rows never multiply rows (field-sales rule); False emits one row
    per matching mapping row (engineer rule).  Keys match exactly unless a
    ``collation`` is given, e.g. ``UNICODE_CI`` to ignore case.
    """
    n_rows, n_null = mapping_guards(mapping, mapping_key)
    if collation:
        df = df.withColumn("_src_key", F.collate(F.col(source_key), collation))
        mapping = mapping.withColumn(mapping_key, F.collate(F.col(mapping_key), collation))
    key_col = "_src_key" if collation else source_key
    if one_code_per_key:
        right = min_code_per_key(mapping, mapping_key, code)
    else:
        right = mapping.where(F.col(mapping_key).isNotNull()).select(
            F.col(mapping_key).alias("_map_key"), F.col(code).alias("_map_code"))
    right = right.withColumn("_matched", F.lit(True))
    joined = df.join(right, df[key_col] == right["_map_key"], "left_outer")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    keep = matched | unmapped_condition(F.col(source_key), n_rows, n_null)
    out = (joined.where(keep)
           .withColumn(out_col, F.when(matched, F.col("_map_code")).otherwise(F.col(source_key))))
    if flag_col:
        out = out.withColumn(flag_col, matched)
    return out.drop("_map_key", "_map_code", "_matched", "_src_key")


def mapped_only(df: DataFrame, source_key: str, mapping: DataFrame, mapping_key: str,
                code: str = "new_e_code", *, one_code_per_key: bool, out_col: str = "employee_id") -> DataFrame:
    """Inner join to the mapping (null keys never match)."""
    if one_code_per_key:
        right = min_code_per_key(mapping, mapping_key, code)
    else:
        right = mapping.where(F.col(mapping_key).isNotNull()).select(
            F.col(mapping_key).alias("_map_key"), F.col(code).alias("_map_code"))
    return (df.join(right, df[source_key] == right["_map_key"], "inner")
            .withColumn(out_col, F.col("_map_code")).drop("_map_key", "_map_code"))


def unmapped_only(df: DataFrame, source_key: str, mapping: DataFrame, mapping_key: str) -> DataFrame:
    """Rows whose id is ``NOT IN`` the mapping keys."""
    n_rows, n_null = mapping_guards(mapping, mapping_key)
    if n_null > 0:
        return df.where(F.lit(False))
    if n_rows == 0:
        return df
    keys = mapping.select(F.col(mapping_key).alias("_map_key"))
    return (df.where(F.col(source_key).isNotNull())
            .join(keys, df[source_key] == keys["_map_key"], "left_anti"))


def distinct_keys(mapping: DataFrame, key: str, label: str) -> DataFrame:
    """Distinct keys of a mapping, exact text, with how many rows carry each."""
    return mapping.groupBy(F.col(key).alias("source_id")).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(label).alias("mapping"), "source_id", "n_rows")


def conflicting_keys(mapping: DataFrame, key: str, label: str, code: str = "new_e_code") -> DataFrame:
    """Non-null keys with two or more distinct non-null codes, codes sorted."""
    codes = (mapping.where(F.col(key).isNotNull() & F.col(code).isNotNull())
             .select(key, code).distinct()
             .groupBy(F.col(key).alias("source_id"))
             .agg(F.sort_array(F.collect_list(code)).alias("codes")))
    return (codes.withColumn("n_codes", F.size("codes").cast("bigint")).where(F.col("n_codes") >= 2)
            .select(F.lit(label).alias("mapping"), "source_id", "n_codes", "codes"))


def near_key(text: Column | str) -> Column:
    """A key without outer spaces and with A to Z in lower case; all other characters count."""
    return F.translate(F.trim(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def suggested_codes(rows: DataFrame, source_key: str, mapping: DataFrame, mapping_key: str, system: str,
                    code: str = "new_e_code") -> DataFrame:
    """Codes for ids without a mapping row that equal a key but for case and outer spaces.

    One row for each id and code, with the number of rows that carry the id.  Rows are
    counted per id first, so the joins see distinct ids only.
    """
    ids = rows.where(F.col(source_key).isNotNull()).groupBy(F.col(source_key).alias("source_id")).agg(F.count("*").alias("n_rows"))
    keys = mapping.select(F.col(mapping_key).alias("source_id"))
    near = mapping.where(F.col(code).isNotNull()).select(near_key(mapping_key).alias("_near"), F.col(code).alias("employee_id")).distinct()
    return (ids.join(keys, "source_id", "left_anti").withColumn("_near", near_key("source_id")).where("_near != ''")
            .join(near, "_near").select(F.lit(system).alias("system"), "source_id", "employee_id", "n_rows"))

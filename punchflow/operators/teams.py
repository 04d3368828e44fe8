"""Whole teams of managers, indirect reports included, and their daily activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def managers_below(managers: DataFrame, links: DataFrame) -> DataFrame:
    """``top, manager``: every manager with all managers that links lead to, themselves included.

    ``links`` are distinct pairs ``manager, below``.  Each round follows the links of the
    pairs that the round before found, so there are as many rounds as levels, and
    managers in a circle end it as well.  Rounds are written to the checkpoint folder.
    """
    found = managers.select(F.col("manager").alias("top"), "manager").checkpoint()
    newest = found
    while not newest.isEmpty():
        reached = newest.join(links, "manager").select("top", F.col("below").alias("manager")).distinct()
        newest = reached.join(found, ["top", "manager"], "left_anti").checkpoint()
        found = found.union(newest)
    return found


def team_members(active: DataFrame, mapping: DataFrame) -> DataFrame:
    """``manager_id, user_erp_id, is_field_user`` for everyone in a manager's whole team, once.

    A manager is named by any code of theirs: their own id, or one that ``mapping`` gives it.
    """
    direct = active.where("manager_erp_id != ''").select(F.col("manager_erp_id").alias("manager"), "user_erp_id").distinct()
    field = active.groupBy("user_erp_id").agg(F.max("is_field_user").alias("is_field_user"))
    managers = direct.select("manager").distinct()
    mapped = mapping.where("new_e_code is not null").select(F.col("sales_id").alias("user_erp_id"), F.col("new_e_code").alias("code"))
    codes = mapped.union(active.select("user_erp_id", "user_erp_id")).distinct()
    # Only people who manage someone lead further down.
    leading = codes.join(managers, codes["code"] == managers["manager"]).select("user_erp_id", F.col("code").alias("below"))
    links = direct.join(leading, "user_erp_id").select("manager", "below").distinct()
    return managers_below(managers, links.checkpoint()).join(direct, "manager").select(F.col("top").alias("manager_id"), "user_erp_id").distinct().join(field, "user_erp_id")


def team_activity(active: DataFrame, mapping: DataFrame, tasks: DataFrame) -> DataFrame:
    """For each manager and day with activities: field employees in the whole team, and those active that day.

    The days are a short list, one entry per calendar day.
    """
    team = team_members(active, mapping).checkpoint()
    present = tasks.select("user_erp_id", "punch_date").distinct()
    days = F.array(*(F.lit(row.punch_date) for row in present.select("punch_date").distinct().collect())).cast("array<date>")
    sizes = team.groupBy("manager_id").agg(F.count_if("is_field_user").alias("team_size"))
    n_active = team.where("is_field_user").join(present, "user_erp_id").groupBy("manager_id", "punch_date").agg(F.count("*").alias("n_active"))
    return sizes.select("manager_id", F.explode(days).alias("punch_date"), "team_size").join(
        n_active, ["manager_id", "punch_date"], "left").select(
        "manager_id", "punch_date", "team_size", F.coalesce("n_active", F.lit(0).cast("bigint")).alias("n_active"))

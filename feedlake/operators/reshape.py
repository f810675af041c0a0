"""Projection and unnesting operators.

All of them are narrow transformations (Project / Generate): they never
shuffle, and Catalyst prunes the columns they do not need down to the scan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.columns import date_key


def select_aliased(df: DataFrame, mapping: Mapping[str, str] | Iterable[str]) -> DataFrame:
    """Keep some columns, optionally renamed: ``{source: target}`` or names."""
    if isinstance(mapping, Mapping):
        return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])
    return df.select(*mapping)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names that are absent are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def pluck_path(df: DataFrame, path: str, alias: str = "items") -> DataFrame:
    """Follow a struct/array path such as ``data.children.data``."""
    return df.select(F.col(path).alias(alias))


def flatten_struct(df: DataFrame, struct_col: str, keep_parent: bool = False) -> DataFrame:
    """Lift the fields of a struct column to top-level columns (one level)."""
    others = [F.col(c) for c in df.columns if keep_parent or c != struct_col]
    return df.select(*others, F.col(f"{struct_col}.*"))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns; names that are absent are ignored."""
    return df.drop(*names)


def explode_items(df: DataFrame, array_col: str, keep: Iterable[str] = ()) -> DataFrame:
    """One row per array element, the element's struct fields as columns.

    ``inline`` fuses the explode with the struct flattening; NULL or empty
    arrays give no row.
    """
    return df.select(*keep, F.inline(F.col(array_col)))


def explode_children(
    df: DataFrame,
    array_col: str,
    parent_cols: Iterable[str],
    child_fields: Iterable[str],
    child_alias: Mapping[str, str] | None = None,
    position: str | None = None,
) -> DataFrame:
    """One row per child element, carrying the parent's columns.

    Parent columns win name clashes unless a child field is given an alias in
    ``child_alias``.  ``position`` adds the element's 0-based array index.
    NULL or empty arrays give no row.
    """
    child_alias = dict(child_alias or {})
    gen = F.posexplode(array_col).alias("_pos", "_child") if position else F.explode(array_col).alias("_child")
    exploded = df.select(*parent_cols, gen)
    parent_cols = list(parent_cols)
    cols: list[Column] = [F.col(c) for c in parent_cols]
    if position:
        cols.append(F.col("_pos").alias(position))
    for f in child_fields:
        cols.append(F.col(f"_child.{f}").alias(child_alias.get(f, f)))
    return exploded.select(*cols)


def tag_batch(df: DataFrame, run_date: _dt.date | str | Column, name: str = "dateid") -> DataFrame:
    """Add the ``yyyyMMdd`` run-date tag of the batch."""
    if isinstance(run_date, str):
        run_date = _dt.date.fromisoformat(run_date)
    return df.withColumn(name, date_key(run_date))


def explode_post_awards(bronze: DataFrame) -> DataFrame:
    """Every award element of every bronze post, with its array position.

    Nothing is de-duplicated: repeated bronze rows give repeated output rows.
    The award's own ``id``, ``name`` and ``subreddit_id`` are renamed so the
    post's columns keep their names.
    """
    exploded = bronze.select(
        F.col("id").alias("post_id"),
        "dateid",
        "author",
        "score",
        "subreddit_id",
        "subreddit",
        F.posexplode("all_awardings").alias("position", "a"),
    )
    return exploded.select(
        "post_id",
        "dateid",
        F.col("position").cast("int").alias("position"),
        "author",
        "score",
        "subreddit_id",
        "subreddit",
        F.col("a.id").alias("award_id"),
        F.col("a.name").alias("award_name"),
        F.col("a.description").alias("description"),
        F.col("a.award_type").alias("award_type"),
        F.col("a.award_sub_type").alias("award_sub_type"),
        F.col("a.coin_price").alias("coin_price"),
        F.col("a.coin_reward").alias("coin_reward"),
        F.col("a.count").alias("count"),
        F.col("a.subreddit_id").alias("award_subreddit_id"),
        F.col("a.icon_url").alias("icon_url"),
    )

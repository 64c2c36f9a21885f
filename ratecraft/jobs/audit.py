"""Cleaning checks over the development ratings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ratecraft.jobs._common import dev, movies, output_dir
from ratecraft.operators import audit
from ratecraft.plans.quality import catalog_consistency as catalog_issues
from ratecraft.plans.quality import route_ratings


def count_na_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells with the text "NA" and null cells, over all columns."""
    return audit.count_na_cells(dev(spark, data_dir))


def count_blank_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells that are empty or one space, over all columns."""
    return audit.count_blank_cells(dev(spark, data_dir))


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, "NA" cells, blank cells, null cells and NaN ratings, in one pass."""
    return audit.audit_table(dev(spark, data_dir))


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column's position, name and type, with the row count."""
    return audit.profile_table(dev(spark, data_dir))


def quarantine_bad_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean rows and quarantined rows (with reason); return every rating_id's reason."""
    root = output_dir(spark, "quarantine", data_dir)
    return route_ratings(dev(spark, data_dir), os.path.join(root, "clean"), os.path.join(root, "quarantine"))


def catalog_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings whose movie is unknown to the catalogue or whose title or genres differ from it."""
    return catalog_issues(dev(spark, data_dir), movies(spark, data_dir))

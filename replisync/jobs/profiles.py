"""Profiling jobs on complaints: spelling variants, estimates and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replisync.operators import profile
from replisync.session import read_table


def file_no_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """File numbers written in several ways that are the same once normalised."""
    return profile.spelling_variants(read_table(spark, data_dir, "complaints"), "file_no",
                                     profile.file_number_normal_form(F.col("__v")))


FILE_NO_VARIANTS_SQL = r"""
WITH t AS (SELECT file_no, regexp_replace(file_no, '^\s+|\s+$', '', 'g') AS t FROM complaints WHERE file_no IS NOT NULL),
n AS (SELECT file_no, CASE WHEN regexp_full_match(t, '[0-9]+')
                           THEN CASE WHEN ltrim(t, '0') = '' THEN '0' ELSE ltrim(t, '0') END
                           ELSE t END AS normal
      FROM t WHERE t <> '')
SELECT normal, list_sort(list(DISTINCT file_no)) AS spellings, count(*) AS n
FROM n GROUP BY normal HAVING count(DISTINCT file_no) >= 2
"""


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insurer names stored in spellings that differ only in case or edge white space."""
    return profile.spelling_variants(read_table(spark, data_dir, "complaints"), "company",
                                     profile.name_normal_form(F.col("__v")))


COMPANY_NAME_VARIANTS_SQL = r"""
WITH n AS (SELECT company, lower(regexp_replace(company, '^\s+|\s+$', '', 'g')) AS normal
           FROM complaints WHERE company IS NOT NULL)
SELECT normal, list_sort(list(DISTINCT company)) AS spellings, count(*) AS n
FROM n GROUP BY normal HAVING count(DISTINCT company) >= 2
"""


def approx_distinct_file_no(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct file numbers per insurer (HyperLogLog++, 1% error)."""
    return profile.approx_distinct_by(read_table(spark, data_dir, "complaints"), "company", "file_no")


def approx_recovery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate recovery quantiles (50, 90, 99) per coverage line."""
    return profile.approx_quantiles_by(read_table(spark, data_dir, "complaints"), "coverage", "recovery")


def sample_rows(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """About one percent of complaints, each row kept independently."""
    return read_table(spark, data_dir, "complaints").sample(withReplacement=False, fraction=0.01, seed=seed)

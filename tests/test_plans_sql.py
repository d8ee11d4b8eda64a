"""Each job with a SQL statement of its result is compared with that SQL run by
DuckDB over the same Parquet tables (views named after the tables), on the
smallest table set and on the table set with nulls and repeated keys."""

import math
import os

import duckdb
import pytest

from sparkstudy.plans import games, lead_reviews, leads, staff

CASES = [
    (staff.employee_null_profile, staff.EMPLOYEE_NULL_PROFILE_SQL),
    (staff.employee_describe, staff.EMPLOYEE_DESCRIBE_SQL),
    (staff.employee_numeric_profile, staff.EMPLOYEE_NUMERIC_PROFILE_SQL),
    (staff.employee_category_frequency, staff.EMPLOYEE_CATEGORY_FREQUENCY_SQL),
    (staff.department_headcount, staff.DEPARTMENT_HEADCOUNT_SQL),
    (staff.department_salary_crosstab, staff.DEPARTMENT_SALARY_CROSSTAB_SQL),
    (staff.department_attrition_summary, staff.DEPARTMENT_ATTRITION_SUMMARY_SQL),
    (staff.attrition_status_summary, staff.ATTRITION_STATUS_SUMMARY_SQL),
    (staff.feature_average_rank, staff.FEATURE_AVERAGE_RANK_SQL),
    (staff.employee_box_stats, staff.EMPLOYEE_BOX_STATS_SQL),
    (staff.employee_intake, staff.EMPLOYEE_INTAKE_SQL),
    (leads.lead_header_mapping, leads.LEAD_HEADER_MAPPING_SQL),
    (leads.lead_file_ingest, leads.LEAD_FILE_INGEST_SQL),
    (leads.lead_dedup_first, leads.LEAD_DEDUP_FIRST_SQL),
    (leads.lead_null_profile, leads.LEAD_NULL_PROFILE_SQL),
    (leads.phone_split, leads.PHONE_SPLIT_SQL),
    (leads.phone_validate, leads.PHONE_VALIDATE_SQL),
    (leads.phone_format_e164, leads.PHONE_FORMAT_E164_SQL),
    (leads.phone_locate, leads.PHONE_LOCATE_SQL),
    (leads.contact_explode, leads.CONTACT_EXPLODE_SQL),
    (leads.audience_select, leads.AUDIENCE_SELECT_SQL),
    (leads.send_group_assign, leads.SEND_GROUP_ASSIGN_SQL),
    (leads.contact_campaign, leads.CONTACT_CAMPAIGN_SQL),
    (leads.send_list_export, leads.SEND_LIST_EXPORT_SQL),
    (leads.send_group_balance, leads.SEND_GROUP_BALANCE_SQL),
    (leads.contact_dedup_formatted, leads.CONTACT_DEDUP_FORMATTED_SQL),
    (leads.nationality_frequency, leads.NATIONALITY_FREQUENCY_SQL),
    (leads.phone_location_frequency, leads.PHONE_LOCATION_FREQUENCY_SQL),
    (leads.lead_quality_by_file, leads.LEAD_QUALITY_BY_FILE_SQL),
    (leads.lead_yield_by_year, leads.LEAD_YIELD_BY_YEAR_SQL),
    (leads.contact_master_upsert, leads.CONTACT_MASTER_UPSERT_SQL),
    (games.score_group_frequency, games.SCORE_GROUP_FREQUENCY_SQL),
    (games.score_zscore, games.SCORE_ZSCORE_SQL),
    (games.score_trim_outliers, games.SCORE_TRIM_OUTLIERS_SQL),
    (games.score_box_stats, games.SCORE_BOX_STATS_SQL),
    (games.game_null_profile, games.GAME_NULL_PROFILE_SQL),
    (games.critic_score_describe, games.CRITIC_SCORE_DESCRIBE_SQL),
    (games.genre_sales_share, games.GENRE_SALES_SHARE_SQL),
    (leads.lead_phone_reuse, leads.LEAD_PHONE_REUSE_SQL),
    (lead_reviews.lead_file_overlap, lead_reviews.LEAD_FILE_OVERLAP_SQL),
    (lead_reviews.lead_phone_recovery, lead_reviews.LEAD_PHONE_RECOVERY_SQL),
    (lead_reviews.campaign_waves, lead_reviews.CAMPAIGN_WAVES_SQL),
]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def _duck(tables_dir):
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path, _duck(path)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, tables, job, sql):
    tables_dir, con = tables
    df = job(spark, tables_dir)
    res = con.execute(sql)
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in res.description]
    assert _rows(tuple(r) for r in df.collect()) == _rows(res.fetchall())

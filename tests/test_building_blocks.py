import pytest

from shelfline.plans import building_blocks as bb
from shelfline.plans import building_blocks_sql as sql
from tests.conftest import assert_same_bag, data_dir, duck

CASES = [
    (bb.csv_gzip_sink_job, sql.CSV_GZIP_SINK_SQL),
    (bb.processed_rescan_job, sql.PROCESSED_RESCAN_SQL),
    (bb.staging_bulk_load_job, sql.STAGING_BULK_LOAD_SQL),
    (bb.zone_manifest_job, sql.ZONE_MANIFEST_SQL),
    (bb.manifest_allowlist_job, sql.MANIFEST_ALLOWLIST_SQL),
    (bb.datasets_present_job, sql.DATASETS_PRESENT_SQL),
    (bb.zone_promote_job, sql.ZONE_PROMOTE_SQL),
    (bb.cast_year_int_job, sql.CAST_YEAR_INT_SQL),
    (bb.filter_year_nonzero_job, sql.FILTER_YEAR_NONZERO_SQL),
    (bb.filter_year_before_job, sql.FILTER_YEAR_BEFORE_SQL),
    (bb.replace_publisher_job, sql.REPLACE_PUBLISHER_SQL),
    (bb.cast_age_int_job, sql.CAST_AGE_INT_SQL),
    (bb.null_age_outliers_job, sql.NULL_AGE_OUTLIERS_SQL),
    (bb.split_location_job, sql.SPLIT_LOCATION_SQL),
    (bb.location_parts_job, sql.LOCATION_PARTS_SQL),
    (bb.drop_location_job, sql.DROP_LOCATION_SQL),
    (bb.project_ratings_job, sql.PROJECT_RATINGS_SQL),
    (bb.ratings_semi_join_job, sql.RATINGS_SEMI_JOIN_SQL),
    (bb.distinct_isbn_job, sql.DISTINCT_ISBN_SQL),
    (bb.delete_matching_keys_job, sql.DELETE_MATCHING_KEYS_SQL),
    (bb.insert_select_append_job, sql.INSERT_SELECT_APPEND_SQL),
    (bb.staging_reset_job, sql.STAGING_RESET_SQL),
    (bb.warehouse_create_job, sql.WAREHOUSE_CREATE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, query):
    tables = data_dir(scale)
    assert_same_bag(job(spark, tables), duck(tables, query))


def test_gzip_sink_keeps_odd_text(spark):
    # Made-up values that a CSV round trip commonly breaks.
    from shelfline.sources.processed import read_processed, write_processed
    from shelfline.sources.tables import new_run_dir
    values = [None, "", " lead", 'q"uote', "a,b", "x\ny", "b\\s", "c\r\nd", "  ", "é", "trail "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    path = f"{new_run_dir(spark, 'test')}/t"
    write_processed(df, path)
    assert sorted(map(repr, (r.v for r in read_processed(spark, path, "v STRING").collect()))) == \
        sorted(map(repr, values))

"""Every named query returns its documented columns, in order, with their types."""

import pytest

from tapline.plans import insights, jobs, reports
from tapline.streaming import totals

RESULT = "name:string,avg_overall:double,review_count:bigint"
RECORD = (
    "name:string,beer_id:int,brewer_id:int,abv:float,style:string,appearance:float,"
    "aroma:float,palate:float,taste:float,overall:float,review_time:bigint"
)
LOADED = "file_name:string,line_no:bigint," + RECORD

SCHEMAS = {
    reports.average_with_count: RESULT,
    reports.average_with_count_by_beer_id: "beer_id:int,avg_overall:double,review_count:bigint",
    reports.average_with_count_by_brewer: "brewer_id:int,avg_overall:double,review_count:bigint",
    reports.average_with_count_by_style: "style:string,avg_overall:double,review_count:bigint",
    reports.average_abv_by_style: "style:string,avg_abv:double,review_count:bigint",
    reports.aspect_averages_by_name: "name:string,avg_appearance:double,avg_aroma:double,"
    "avg_palate:double,avg_taste:double,avg_overall:double,review_count:bigint",
    reports.project_measure: "name:string,overall:float,one:bigint",
    reports.group_by_position: "name:string,sum_overall:double",
    reports.grouped_sum: "name:string,sum_overall:double",
    reports.grouped_sum_and_count: "name:string,sum_overall:double,review_count:bigint",
    reports.mean_from_sums: RESULT,
    reports.name_collisions: "name:string,beer_count:bigint,review_count:bigint",
    reports.format_reviews: "line:string",
    reports.format_reviews_with_time: "line:string",
    reports.scan_reviews_lenient: RECORD,
    reports.bad_line_report: "file_name:string,line_no:bigint,line:string,reason:string",
    reports.file_validation_report: "file_name:string,data_lines:bigint,bad_lines:bigint,accepted:boolean",
    jobs.scan_positional: "f0:string,f1:int,f2:int,f3:float,f4:string,f5:float,f6:float,"
    "f7:float,f8:float,f9:float,f10:bigint",
    jobs.scan_reviews: RECORD,
    jobs.positional_to_reviews: RECORD,
    jobs.ingest_review_export: RECORD,
    jobs.review_average_job_positional: RESULT,
    jobs.review_average_job_named: RESULT,
    jobs.ingest_uploads_with_quarantine: LOADED,
    jobs.ingest_uploads_crlf_aware: LOADED,
    jobs.upload_average_with_count: RESULT,
    jobs.write_result_delimited: RESULT,
    jobs.write_result_table: RESULT,
    totals.running_totals_upsert: "name:string,sum_overall:double,review_count:bigint,avg_overall:double",
    insights.partner_upload_quality: "partner:string,files:bigint,data_lines:bigint,bad_lines:bigint,accepted_files:bigint",
    insights.normalized_name_average: "name_key:string,avg_overall:double,review_count:bigint,spellings:bigint",
    insights.monthly_average_by_name: "name:string,month:date,avg_overall:double,review_count:bigint",
    insights.duplicate_submissions: "name:string,review_count:bigint,repeat_count:bigint,"
    "avg_overall:double,avg_overall_without_repeats:double",
    insights.reexported_files: "file_name:string,earlier_file_name:string,data_lines:bigint,"
    "arrived_at:timestamp,earlier_arrived_at:timestamp",
    insights.top_rated_by_style: "style:string,rank:int,name:string,avg_overall:double,review_count:bigint",
    insights.review_time_units: "name:string,beer_id:int,brewer_id:int,review_time:bigint,"
    "review_seconds:bigint,review_date:date",
}


@pytest.mark.parametrize("query", list(SCHEMAS), ids=[f.__name__ for f in SCHEMAS])
def test_query_schema(spark, sf001, query):
    df = query(spark, sf001)
    got = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == SCHEMAS[query]

import csv
import io
import random
import zipfile
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id
from holdfast.plans.ingest import AUDIT_TABLE, REJECTED_TABLE, ingest, rejection_summary
from holdfast.session import materialize, session_options
from holdfast.settings import FileSettings
from holdfast.sources import csv_lines
from holdfast.sources.deliveries import identify_files, list_files, read_records
from holdfast.sources.feeds import FEEDS
from holdfast.sources.store import Store
from holdfast.streaming.landing import start_ingest_stream
from tests import brute_force
from tests.building import write_files, make_zip
from tests.comparing import assert_rows_equal

SETTINGS = FileSettings()
FEEDS_BY_FILE_NAME = {feed.file_name: feed for feed in FEEDS}

VISITS_HEADER = "member_id,url,title,description,timestamp\n"
CLAIMS_HEADER = "member_id,icd_code,diagnosis_date\n"
SINGLE_VISIT_CSV = VISITS_HEADER + "1,/a,Diet,,2025-01-02 03:04:05\n"

# Synthetic test data, intentionally malformed.
EDGE_CASE_FILES = {
    "1_churn_labels.csv": (
        '\ufeff\r\n\r\n"outreach",extra,signup_date,churn,member_id\r\n'
        "1,x,2024-02-29,0,9223372036854775807\r\n\r\n"
        'NA,,"",null,"N/A"\r\n'
        "-1,x,0001-01-01,+7,007\r\n"
        "1,x,2023-02-29,0,1\r\n1,x,2024-2-3,0,1\r\n1,x,0000-01-01,0,1\r\n1,x,2024-01-01 ,0,1\r\n"
        "1,x,,2147483648,1\r\n1,x,,0,9223372036854775808\r\n1,x,,0, 1\r\n1.0,x,,0,1\r\n"
        '1,x,,0,"1\n"\r\n1,x,,0,١\r\n1,x,,0\r\n1,x,,0,1,\r\n \r\n""\r\n'
        "0,x,,1,5"
    ),
    "2_app_usage.csv": (
        "member_id,event_type,timestamp\n"
        '1,"a, ""b""\r\n\nc",2025-03-09 02:30:00\n'
        '1,"back\\",\n1, NA ,\n1,na,\n,,\n,,\n'
        "1,x,2025-01-01T00:00:00\n1,x,2025-01-01 24:00:00\n1,x,2025-01-01 00:00:60\n"
        "1,x,2025-01-01\n1,x,2025-01-01 00:00:00Z\n"
    ),
    "deep/er/3_claims.csv": CLAIMS_HEADER.strip(),
    "4_claims.csv": "",
    "5_claims.csv": "\n\n",
    "6_claims.csv": "member_id,ICD_code,diagnosis_date\n1,I10,2025-01-01\n",
    "7_notes.txt": CLAIMS_HEADER,
    "8_web_visits.zip": make_zip(
        {"any name": "\ufeff" + SINGLE_VISIT_CSV + "x,/b,,,\n"}
    ),
    "9_web_visits.zip": make_zip(
        {"folder/": "", "folder/a": SINGLE_VISIT_CSV}, zipfile.ZIP_STORED
    ),
    "10_web_visits.zip": make_zip({"a": SINGLE_VISIT_CSV, "b": SINGLE_VISIT_CSV}),
    "11_web_visits.zip": make_zip({}),
    "12_web_visits.zip": make_zip({"a": SINGLE_VISIT_CSV})[:-30],
    "13_web_visits.zip": make_zip({"a": SINGLE_VISIT_CSV}, zipfile.ZIP_STORED).replace(
        b"Diet", b"Dirt"
    ),
    "14_web_visits.zip": make_zip({"a": SINGLE_VISIT_CSV.encode() + b"2,/\xff,,,\n"}),
    "15_web_visits.zip": make_zip({"a": CLAIMS_HEADER}),
    "16_web_visits.zip": b"PK",
    "17_web_visits.zip": b"",
    "18_web_visits.zip": make_zip({"a": ""}),
    "-19_claims.csv": CLAIMS_HEADER + "1, i10 ,\n",
}


def assert_ingested(store, files):
    expected_audit = []
    expected_records = {feed.table: [] for feed in FEEDS}
    for path, content in files.items():
        file_id, _, name = path.rpartition("/")[2].partition("_")
        status, accepted_rows, rejected_count = "unknown_name", [], 0
        if name in FEEDS_BY_FILE_NAME:
            raw = content.encode() if isinstance(content, str) else content
            status, accepted_rows, rejected_count = brute_force.parse_delivered_file(
                raw, FEEDS_BY_FILE_NAME[name]
            )
            expected_records[FEEDS_BY_FILE_NAME[name].table] += [
                (int(file_id), *row) for row in accepted_rows
            ]
        counts = (
            (len(accepted_rows), rejected_count) if status == "loaded" else (None, None)
        )
        expected_audit.append((int(file_id), name, status, *counts))

    audit_columns = (
        "file_id",
        "file_name",
        "status",
        "accepted_records",
        "rejected_records",
    )
    assert_rows_equal(store.read(AUDIT_TABLE).select(*audit_columns), expected_audit)
    for table, rows in expected_records.items():
        assert_rows_equal(store.read(table), rows)


def assert_balanced_partitions(records, expected_count):
    partition_sizes = [
        row["count"] for row in records.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == expected_count
        and max(partition_sizes) < 0.3 * expected_count
    )


def override_split_size(spark, size):
    return session_options(spark, {"spark.sql.files.maxPartitionBytes": size})


def make_multiline_visits_csv(num_records):
    """Build a CSV with quoted newlines, fields longer than a chunk and embedded record-like lines."""
    rng, buffer = random.Random(5), io.StringIO()
    field_values = [
        "plain",
        '"',
        '""\n',
        "é\n\n☃,",
        "1,/x,y,z,\n" * 60,
        "\ufeffmark",
        "",
        "a\r\nb",
    ]
    writer = csv.writer(buffer)
    for member_id in range(num_records):
        writer.writerow(
            [member_id, *rng.choices(field_values, k=rng.choice([3] * 9 + [4])), ""]
        )
    return VISITS_HEADER + buffer.getvalue()


def test_ingests_edge_case_files(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in box",
        {**EDGE_CASE_FILES, ".upload": "x", "_logs/claims.csv": "x"},
    )
    with session_options(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        store = ingest(spark, input_dir, tmp_path / "out", SETTINGS)
        assert_ingested(store, EDGE_CASE_FILES)

    assert_rows_equal(
        store.read("members").drop("file_id"),
        [
            (2**63 - 1, 0, date(2024, 2, 29), 1),
            (None, None, None, None),
            (7, 7, date(1, 1, 1), -1),
            (5, 1, None, 0),
        ],
    )
    assert_rows_equal(
        rejection_summary(store),
        [
            ("members", "bad_signup_date", 1, 4),
            ("members", "bad_churn", 1, 1),
            ("members", "bad_member_id", 1, 4),
            ("members", "bad_outreach", 1, 1),
            ("members", "field_count", 1, 4),
            ("app_usage", "bad_ts", 1, 5),
            ("claims", "missing_column", 3, 0),
            ("web_visits", "bad_member_id", 1, 1),
            ("web_visits", "bad_archive", 7, 0),
            ("web_visits", "missing_column", 2, 0),
            (None, "unknown_name", 1, 0),
        ],
    )
    rejected_records = {row.record for row in store.read(REJECTED_TABLE).collect()}
    assert {"1,x,,0", "member_id=x, url=/b"} <= rejected_records


def test_ingests_sample_files(spark, tmp_path, sample_tables):
    files = {
        f"{file_id}_{name}": content
        for table in ("csv_files", "web_archives")
        for row in pq.read_table(f"{sample_tables}/{table}.parquet").to_pylist()
        for file_id, name, content in [row.values()]
    }
    input_dir = write_files(tmp_path / "in", files)
    assert_ingested(ingest(spark, input_dir, tmp_path / "out", SETTINGS), files)


def test_rerun_ingests_only_new_files(spark, tmp_path):
    files = {
        "1_claims.csv": CLAIMS_HEADER + "1,I10,\n1,I10,\n",
        "2_web_visits.zip": b"no archive",
    }
    new_files = {"3_claims.csv": files["1_claims.csv"]}
    for batch in (files, {}, new_files):
        store = ingest(
            spark, write_files(tmp_path / "in", batch), tmp_path / "out", SETTINGS
        )
    assert_ingested(store, files | new_files)
    assert store.read(REJECTED_TABLE).count() == 1


@pytest.mark.parametrize("piece_bytes", [97, 2000])
def test_result_is_independent_of_chunk_boundaries(spark, tmp_path, piece_bytes):
    events_csv = make_multiline_visits_csv(30).replace(
        "url,title", "event_type,other", 1
    )
    files = {
        "20_web_visits.zip": make_zip(
            {"a": make_multiline_visits_csv(80)}, zipfile.ZIP_STORED
        ),
        "21_app_usage.csv": "\n" * 300 + events_csv,
        "22_claims.csv": make_multiline_visits_csv(5),
        **EDGE_CASE_FILES,
    }
    input_dir = write_files(tmp_path / "in", files)
    store = ingest(
        spark, input_dir, tmp_path / "out", FileSettings(piece_bytes=piece_bytes)
    )
    assert_ingested(store, files)
    assert store.read(REJECTED_TABLE).filter("file_id = 22").count() == 1


@pytest.mark.parametrize("name", ["web_visits.zip", "app_usage.csv"])
def test_large_file_with_literal_quote_is_fully_parsed_in_parallel(
    spark, many_ranges, tmp_path, name
):
    text = (
        f'event_type,{VISITS_HEADER}5" screen,1,,,,\n' + '"two\nlines",2,,,,\n' * 1999
    )
    content = make_zip({"a": text}) if name.endswith("zip") else text
    files = identify_files(
        list_files(spark, write_files(tmp_path / "in", {name: content}))
    )
    records = read_records(
        files, FileSettings(piece_bytes=500), str(tmp_path / "scratch")
    )
    with override_split_size(spark, 500):
        assert_balanced_partitions(records.filter("reason IS NULL"), 2000)


def test_oversized_field_does_not_drop_records(spark, tmp_path):
    lines = [f"{member_id},/,,,,session," for member_id in range(1011)]
    lines[10] += '"' + "x" * 70 * 2**20 + '\n"'
    text = "\n".join([f"{VISITS_HEADER.strip()},event_type,notes", *lines])
    for table, name in [
        ("web_visits", "web_visits.zip"),
        ("app_usage", "app_usage.csv"),
    ]:
        content = make_zip({"a": text}) if name.endswith("zip") else text
        input_dir = write_files(tmp_path / table, {name: content})
        store = ingest(spark, input_dir, tmp_path / "out", SETTINGS)
        assert_rows_equal(
            store.read(table).select("member_id"),
            [(member_id,) for member_id in range(1011)],
        )
    assert store.read(REJECTED_TABLE).isEmpty()


def test_handles_bare_carriage_returns_long_headers_and_malformed_quotes(
    spark, tmp_path
):
    files = {
        "1_claims.csv": "member_id,diagnosis_date,icd_code\r\n1,,I10\rX\r\n2,,\r\r\n3\r,,I10\n",
        "2_claims.csv": f'"{"h" * 140_000}\n,",{CLAIMS_HEADER}x,4,I10,\n',
        "{x}[*]/3_claims.csv": CLAIMS_HEADER + '5,"I"10",\n6,"never closed,\n7,I10,\n',
    }
    store = ingest(
        spark, write_files(tmp_path / "a+b%20", files), tmp_path / "out", SETTINGS
    )
    assert_rows_equal(
        store.read("claims").select("member_id", "icd_code"),
        [(1, "I10\rX"), (2, "\r"), (4, "I10"), (5, 'I10"')],
    )
    assert_rows_equal(
        store.read(REJECTED_TABLE).select("reason", "record"),
        [
            ("bad_member_id", "member_id=3\r, icd_code=I10"),
            ("unclosed_quote", '6,"never closed,'),
            ("unclosed_quote", "7,I10,"),
        ],
    )


def test_string_ids_are_ingested_verbatim(spark, tmp_path):
    files = {"claims.csv": CLAIMS_HEADER + '007,,\n7,,\n" a,B ",,\nNA,,\n'}
    settings = FileSettings(id_type="string")
    store = ingest(
        spark, write_files(tmp_path / "in", files), tmp_path / "out", settings
    )
    assert_rows_equal(
        store.read("claims").select("member_id"),
        [("007",), ("7",), (" a,B ",), (None,)],
    )


def test_null_markers_and_datetime_formats_are_configurable(spark, tmp_path):
    files = {
        "claims.csv": CLAIMS_HEADER + "1,NA,03/14/2025\n2,-,2025-03-14\n3,-,-\n",
        "app_usage.csv": "member_id,event_type,timestamp\n1,x,2025-03-09T02:30:00.250\n",
    }
    custom_settings = FileSettings(
        ["-"], date_pattern="MM/dd/yyyy", time_pattern="yyyy-MM-dd'T'HH:mm:ss[.SSS]"
    )
    store = ingest(
        spark, write_files(tmp_path / "in", files), tmp_path / "out", custom_settings
    )
    assert_rows_equal(
        store.read("claims"),
        [(None, 1, "NA", date(2025, 3, 14)), (None, 3, None, None)],
    )
    assert_rows_equal(
        store.read("app_usage"),
        [(None, 1, "x", datetime(2025, 3, 9, 2, 30, 0, 250_000))],
    )


def test_corrupt_files_do_not_fail_the_job(spark, tmp_path):
    """Fuzz ingestion with files whose bytes are randomly corrupted."""
    rng = random.Random(9)
    files = {"0_claims.csv": CLAIMS_HEADER + "1,I10,\n"}
    methods = (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    )
    originals = [
        ("web_visits.zip", make_zip({"a": make_multiline_visits_csv(3)}, method))
        for method in methods
    ]
    originals.append(("claims.csv", (CLAIMS_HEADER + '1,"I10",\n' * 9).encode()))
    for file_id in range(1, 1500):
        name, content = rng.choice(originals)
        corrupted = bytearray(content)
        for _ in range(rng.randint(1, 3)):
            corrupted[rng.randrange(len(corrupted))] = rng.choice(
                [0, 34, 255, rng.randrange(256)]
            )
        files[f"{file_id}_{name}"] = bytes(corrupted)
    store = ingest(
        spark, write_files(tmp_path / "in", files), tmp_path / "out", SETTINGS
    )
    assert store.read(AUDIT_TABLE).count() == len(files)
    assert_rows_equal(store.read("claims").filter("file_id = 0"), [(0, 1, "I10", None)])


def test_ingests_small_and_large_archives_from_remote_storage(spark, tmp_path, remote):
    lines = [f"{member_id},/,,,,{'padding ' * 600}" for member_id in range(7200)]
    text = "\n".join([f"{VISITS_HEADER.strip()},notes", *lines])
    small_zip, large_zip = (
        make_zip({"a": text}, method)
        for method in (zipfile.ZIP_DEFLATED, zipfile.ZIP_STORED)
    )
    assert len(small_zip) < SETTINGS.piece_bytes < len(large_zip)
    write_files(
        tmp_path / "in", {"1_web_visits.zip": small_zip, "2_web_visits.zip": large_zip}
    )

    ingest(spark, f"{remote}/in", f"{remote}/batch", SETTINGS)
    start_ingest_stream(
        spark, f"{remote}/in", tmp_path / "stream", SETTINGS
    ).awaitTermination()
    expected = [(file_id, member_id) for file_id in (1, 2) for member_id in range(7200)]
    for output in ("batch", "stream"):
        ingested_df = Store(spark, tmp_path / output).read("web_visits")
        assert_rows_equal(ingested_df.select("file_id", "member_id"), expected)


def test_chunked_archive_validation_matches_whole_file_validation(spark, tmp_path):
    """Each archive exceeds the tail preview size. Some are intentionally truncated or corrupted."""
    rng = random.Random(1)
    text = VISITS_HEADER + "".join(
        f"{n},{rng.randbytes(4000).hex()},,,\n" for n in range(200)
    )
    methods = (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    )
    archives = [
        make_zip({"folder/": "", "folder/a": text}, method) for method in methods
    ]
    stored_zip = archives[0]
    archives += [
        stored_zip[:-1],
        stored_zip[:-2] + b"\x01\x00\n",
        b"prefix" + stored_zip,
    ]
    archives += [
        stored_zip.replace(b"\n7,", b"\n8,"),
        make_zip({"a": text, "b": ""}),
        text.encode(),
    ]
    files = {
        f"{file_id}_web_visits.zip": content for file_id, content in enumerate(archives)
    }
    input_dir = write_files(tmp_path / "in", files)
    settings = FileSettings(piece_bytes=300_000)
    assert_ingested(ingest(spark, input_dir, tmp_path / "out", settings), files)


def test_only_records_spanning_blocks_are_materialized_or_shuffled(
    spark, tmp_path, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        csv_lines,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    text = CLAIMS_HEADER + ('1,"I10",\n' * 4 + '2,"I\n1\n0",\n') * 1000
    files = identify_files(
        list_files(spark, write_files(tmp_path / "in", {"claims.csv": text}))
    )
    records = read_records(
        files, FileSettings(piece_bytes=4001), str(tmp_path / "scratch")
    )
    assert records.filter("reason IS NULL").count() == 5000
    assert len(materialized_dfs) == 2 and all(
        0 < df.count() <= 2 * len(text) / 4001 for df in materialized_dfs
    )
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert "partitioning" not in plan and "SinglePartition" not in plan


def test_decompressed_text_has_no_parquet_min_max_statistics(spark, tmp_path):
    content = make_zip({"a": VISITS_HEADER + "1,/a,Diet,,\n" * 500})
    files = identify_files(
        list_files(spark, write_files(tmp_path / "in", {"web_visits.zip": content}))
    )
    records = read_records(
        files, FileSettings(piece_bytes=500), str(tmp_path / "scratch")
    )
    assert records.filter("reason IS NULL").count() == 500
    footers = map(pq.read_metadata, (tmp_path / "scratch").glob("*.parquet"))
    column_chunks = [
        footer.row_group(n).column(2)
        for footer in footers
        for n in range(footer.num_row_groups)
    ]
    assert {chunk.path_in_schema for chunk in column_chunks} == {"text"}
    assert not any(
        chunk.is_stats_set and chunk.statistics.has_min_max for chunk in column_chunks
    )


def test_large_archives_are_decompressed_without_sort_or_shuffle(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    visits = "".join(f"{n},/{n * n},Diet,,\n" for n in range(3000))
    archives = {
        f"{n}_web_visits.zip": make_zip({"a": VISITS_HEADER + visits * n})
        for n in (1, 2)
    }
    files = identify_files(list_files(spark, write_files(tmp_path / "in", archives)))
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        records = read_records(
            files, FileSettings(piece_bytes=2000), str(tmp_path / "scratch")
        )
    expected = [(file_id, n, f"/{n * n}") for file_id in (1, 2, 2) for n in range(3000)]
    assert_rows_equal(records.select("file_id", "member_id", "url"), expected)
    (plan,) = plans
    assert "MapInArrow" in plan and "Sort" not in plan and "Exchange" not in plan


def test_file_listing_task_count_is_bounded_by_default_parallelism(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {f"{n}_claims.csv": CLAIMS_HEADER for n in range(2000)}
    )
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        lengths = [row.length for row in list_files(spark, input_dir).collect()]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert lengths == [len(CLAIMS_HEADER)] * 2000
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("listing"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) <= sc.defaultParallelism

"""Tests for reading loan CSVs, using synthetic files with edge-case and malformed quoting."""

import gzip
import random
import re

import pytest

from loanbook.errors import InputError
from loanbook.plans.ingest import inference
from loanbook.plans.ingest.rejects import quarantine_records
from loanbook.plans.profiling.files import profile_files
from loanbook.schema import CSV_COLUMNS
from loanbook.sources import csv_files
from loanbook.sources.tables import create_small_df
from loanbook.streaming.files import ingest_files
from tests import books
from tests.support import assert_same_rows, physical_plan

NOTES = [
    None,
    "plain",
    "a, b",
    'say "hi"',
    "\n",
    'x\n"\n"y',
    "\n\nend,\n",
    '",\n,"',
    "back\\",
    "NULL",
]
NOTES += ["a\r\nb", "line\n" * 900]
RECORDS_SCHEMA = (
    "record_id bigint, file_name string, record_no bigint, record_text string"
)


@pytest.fixture(params=["one task per file", "split files"])
def either_reader(request, configure):
    if request.param == "split files":
        configure(
            {
                "spark.sql.files.maxPartitionBytes": "1500",
                "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            }
        )


def loans_to_rows(loans):
    return [[loan[name] for name in CSV_COLUMNS] for loan in loans]


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_files_round_trip_in_order(spark, tmp_path, either_reader, line_end):
    rng = random.Random(5)
    loans = [
        books.make_loan(
            member_id=rng.choice(NOTES[:-1]), loan_note=rng.choice(NOTES), dti=str(i)
        )
        for i in range(60)
    ]
    books.write_loan_file(tmp_path / "a.csv", loans[:45], line_end=line_end)
    books.write_loan_file(tmp_path / "b.csv", loans[45:], line_end=line_end)
    numbered_rows = [(i, *row) for i, row in enumerate(loans_to_rows(loans), 1)]
    assert_same_rows(csv_files.scan_csv(spark, str(tmp_path)), loans_to_rows(loans))
    assert_same_rows(
        csv_files.scan_csv(spark, str(tmp_path), numbered=True), numbered_rows
    )
    assert_same_rows(
        csv_files.scan_csv_head(spark, str(tmp_path / "a.csv"), 7),
        loans_to_rows(loans[:7]),
    )


def parse_records_sequentially(text):
    """Parse the text sequentially and return (starting line number, record) for each non-empty record."""
    field_pattern = '(?:"(?:[^"]|"")*+"|[^",\n]*+)'
    matches = re.finditer(f"({field_pattern}(?:,{field_pattern})*+|[^\n]*)\n", text)
    return [
        (text.count("\n", 0, match.start()) + 1, match[1])
        for match in matches
        if match[1]
    ]


def read_csv_records(spark, path):
    return csv_files.scan_records(
        spark, csv_files.list_files(spark, str(path)), schema=None
    )[0]


def test_ragged_records_and_stray_quotes(spark, tmp_path, either_reader):
    records = [
        "",
        ",".join(CSV_COLUMNS),
        "",
        "1,2",
        '6 ft 2" tall,a',
        ",".join("x" * 45),
        '"",#',
        "End of extract",
    ]
    (tmp_path / "loans [1].csv").write_text("\N{BYTE ORDER MARK}" + "\n".join(records))
    (tmp_path / "blank.csv").write_text("\n")
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(f'{records[1]}\n"a\nb",c'.encode())
    )
    df = csv_files.scan_csv(spark, str(tmp_path)).select(
        "member_id", "loan_amnt", "loan_note"
    )
    expected = [
        ("1", "2", None),
        ('6 ft 2" tall', "a", None),
        ("x", "x", "x"),
        (None, "#", None),
        ("End of extract", None, None),
        ("a\nb", "c", None),
    ]
    assert_same_rows(df, expected)


@pytest.mark.parametrize("block_bytes", ["128m", "40k"])
def test_unclosed_quote_does_not_affect_other_records_in_batch_or_stream(
    spark, tmp_path, configure, block_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": block_bytes})
    landing = tmp_path / "landing"
    for name, title, line_end in (
        ("plain", "x", "\n"),
        ("quoted", "a, b", "\r"),
        ("two lines", "a\r\nb", "\r\n"),
    ):
        loans = [
            books.make_loan(dti=str(i), title={10: "UNCLOSED", 500: title}.get(i, "x"))
            for i in range(1_000)
        ]
        books.write_loan_file(landing / name, loans, line_end=line_end)
        (landing / name).write_bytes(
            line_end.encode()
            + (landing / name).read_bytes().replace(b"UNCLOSED", b'"oops')
        )
    df = csv_files.scan_csv(spark, str(landing))
    title_counts = df.groupBy(df.issue_d.isNull(), "title").count().collect()
    assert {
        title: count for malformed, title, count in title_counts if not malformed
    } == {"x": 2_995, "a, b": 1, "a\r\nb": 1}
    assert sum(row["count"] for row in title_counts) == 3_000
    job = ingest_files(
        csv_files.stream_file_paths(spark, str(landing), 2), str(tmp_path / "job")
    )
    assert_same_rows(
        job.catch_up().select("loaded_count", "rejected_count"), [(999, 1)] * 3
    )
    assert_same_rows(
        job.table.read().select(*CSV_COLUMNS), df.filter("issue_d IS NOT NULL")
    )


def test_large_file_is_read_in_parallel_without_shuffle(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4000"})
    books.write_loan_file(
        tmp_path / "loans.csv", [books.make_loan(loan_note="a, b")] * 200
    )
    records_df = read_csv_records(spark, tmp_path)
    partition_counts = (
        records_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        sum(row["count"] for row in partition_counts) == 200
        and len(partition_counts) > 8
    )
    assert "Exchange" not in physical_plan(records_df)


def test_records_match_sequential_parse_of_random_text(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "60",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
        }
    )
    text = (
        "header\n"
        + "".join(
            random.Random(9).choices(["a", ",", '"', ',"', '"\n', "\n", "\n"], k=3_000)
        )
        + "\n"
    )
    (tmp_path / "noise.csv").write_text(text)
    expected = [
        ("noise.csv", line_no, i, record)
        for i, (line_no, record) in enumerate(parse_records_sequentially(text))
    ]
    assert_same_rows(read_csv_records(spark, tmp_path), expected[1:])


def test_rejects_are_reported_with_line_and_reason(spark, tmp_path, either_reader):
    valid_record = books.format_csv_record(
        loans_to_rows([books.make_loan(loan_note='two\n"lines", quoted')])[0]
    )
    lines = [
        ",".join(CSV_COLUMNS),
        valid_record,
        '1,"open',
        "",
        valid_record,
        "1,2",
        valid_record + ",",
        valid_record,
    ]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    for _ in range(2):
        tables = quarantine_records(
            spark, str(tmp_path / "in.csv"), str(tmp_path / "out")
        )
    rejects = [(4, lines[2], None, "broken_quoting"), (8, "1,2", 2, "too_few_fields")]
    rejects.append((9, lines[6], 41, "too_many_fields"))
    assert_same_rows(
        tables["rejected_records"], [("in.csv", *reject) for reject in rejects]
    )
    assert_same_rows(
        tables["accepted_records"].select("line_no", "grade"),
        [(2, "B"), (6, "B"), (11, "B")],
    )
    assert_same_rows(tables["record_counts"], [("in.csv", 3, 3)])


def test_typed_scan_infers_schema_from_first_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,x,s\n1,2.5,3\n")
    (tmp_path / "b.csv").write_text("n,x,s\n-2,1e999,b\n1.5,4,\n")
    typed_df = inference.scan_typed_csv(spark, str(tmp_path), inference_rows=2)
    assert typed_df.dtypes == [("n", "bigint"), ("x", "double"), ("s", "string")]
    assert_same_rows(typed_df, [(1, 2.5, "3"), (-2, None, "b"), (None, 4.0, None)])


def test_profile_with_limit_does_not_read_later_files(spark, tmp_path):
    books.write_loan_file(
        tmp_path / "a.csv",
        [books.make_loan(loan_status="Current")] * 3 + [books.make_loan()] * 50,
    )
    (tmp_path / "b.csv").write_text("not a loan file\n")
    profile = profile_files(spark, str(tmp_path), limit=5)
    counts_df = (
        profile["report"].filter("section = 'loan_status'").select("item", "value")
    )
    assert_same_rows(counts_df, [("Current", 3.0), ("Fully Paid", 2.0)])
    assert (
        profile["column_types"]
        .filter("column_name = 'loan_amnt'")
        .first()
        .inferred_type
        == "bigint"
    )


def test_nonstandard_layout_requires_schema_from_header(spark, tmp_path, either_reader):
    columns = ["bureau score", *reversed(CSV_COLUMNS)]
    books.write_loan_file(tmp_path / "loans.csv", [books.make_loan()], columns)
    df = csv_files.scan_csv(spark, str(tmp_path), schema=None)
    assert df.columns == columns and df.first().grade == "B"
    with pytest.raises(InputError, match="CSV header"):
        csv_files.scan_csv(spark, str(tmp_path)).collect()


def test_values_not_matching_inferred_types_become_null(spark):
    rows = [
        (1, "7", "7", None),
        (2, "-8", "1e1", None),
        (3, "2.5", " 3", "4"),
        (4, None, "4", "5"),
    ]
    records_df = create_small_df(spark, rows, "no bigint, a string, b string, c string")
    types_df = inference.infer_types(
        records_df,
        "abc",
        f"no <= {inference.find_head_boundary(records_df, 'no', n=2)}",
    )
    assert_same_rows(
        types_df,
        [
            ("a", 1, "bigint", 4, 1, 1),
            ("b", 2, "double", 4, 0, 1),
            ("c", 3, "string", 4, 2, 0),
        ],
    )
    expected = [
        (1, 7, 7.0, None),
        (2, -8, 10.0, None),
        (3, None, None, "4"),
        (4, None, 4.0, "5"),
    ]
    assert_same_rows(inference.cast_to_inferred_types(records_df, types_df), expected)


def test_missing_source_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError):
        csv_files.scan_csv(spark, str(tmp_path / "nothing"))


def test_restored_files_match_parsed_records(spark):
    texts = [
        books.format_csv_record(row)
        for row in loans_to_rows(books.make_loan(loan_note=note) for note in NOTES)
    ]
    texts[2:2] = ['a,"never closed', 'b,"x"y,z', "c,bare\nbreak"]
    records_df = create_small_df(
        spark,
        [(i, "f.csv", i, text) for i, text in enumerate(["header", *texts])],
        RECORDS_SCHEMA,
    )
    parsed_df = csv_files.parse_records(records_df)
    restored_df = csv_files.scan_csv(
        spark, csv_files.restore_files(records_df, records_per_piece=6)
    )
    assert parsed_df.count() == len(texts) and len(restored_df.inputFiles()) == 3
    assert_same_rows(restored_df, parsed_df.select(*CSV_COLUMNS))

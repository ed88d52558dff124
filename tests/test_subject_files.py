import pytest
from stridemill.queries import uploads
from tests.support import HEADER, add_rows, at, csv_text, collect_sorted_tuples

# Synthetic CSV files; several are intentionally malformed.
CSV_TEXTS = {
    501: f"\ufeff\n{HEADER}\r\n9,1,2,3,4,5,6,7.0\r\n\r\n,,,,,,,\r\nNaN,-1e-2\r\n",
    502: "label,remark,back_y,label\n6,strap moved,.5,word",
    503: f"{HEADER}\n0,1,2,3,4,5,6,1\n1,1,2,3,4,5,6,1,9\n",
    504: f"{HEADER}\n0,1,2,3,4,5,6,1.5\n",
    505: "",
    506: "\n\r\n",
    507: HEADER,
}
ABSENT_COLUMNS = "back_x,back_z,thigh_x,thigh_y,thigh_z"
EXPECTED_REPORT = [
    (501, "readable", 3, None, ""),
    (502, "readable", 1, None, ABSENT_COLUMNS),
    (503, "surplus_fields", 2, 1, ""),
    (504, "bad_value", 1, 0, ""),
    (505, "empty", 0, None, None),
    (506, "empty", 0, None, None),
    (507, "readable", 0, None, ""),
]
EXPECTED_READINGS = [
    (501, 0, "9", 1, 2, 3, 4, 5, 6, 7),
    (501, 1, *[None] * 8),
    (501, 2, None, -0.01, *[None] * 6),
    (502, 0, None, None, 0.5, None, None, None, None, 6),
]
REPORT_COLUMNS = ("subject_id", "status", "n_lines", "first_bad_row", "absent_columns")


@pytest.fixture
def folder(tmp_path):
    raw_dir = tmp_path / "raw files"
    raw_dir.mkdir()
    for subject_id, text in CSV_TEXTS.items():
        (raw_dir / f"{subject_id}.csv").write_bytes(text.encode())
    (raw_dir / "notes.csv").write_text("not,a,subject")
    return raw_dir


@pytest.fixture
def upload_dir(tmp_path):
    rows = [
        (-subject_id, subject_id, at(0), text) for subject_id, text in CSV_TEXTS.items()
    ]
    return add_rows(tmp_path, "subject_files", rows)


def test_skipped_uploads_are_stored_with_reason(spark, upload_dir, out_dir):
    expected_skipped = [
        (subject_id, status)
        for subject_id, status, *_ in EXPECTED_REPORT
        if status != "readable"
    ]
    uploads.ingest_subject_files(spark, upload_dir, out_dir)
    skipped_df = spark.read.parquet(f"{out_dir}/skipped_files.parquet")
    assert collect_sorted_tuples(skipped_df, "subject_id", "status") == expected_skipped

    uploads.file_load_report(spark, upload_dir, out_dir)
    quarantined_df = spark.read.parquet(f"{out_dir}/quarantined_files.parquet")
    expected_quarantined = [
        (subject_id, status, CSV_TEXTS[subject_id])
        for subject_id, status in expected_skipped
    ]
    assert (
        collect_sorted_tuples(quarantined_df, "subject_id", "status", "csv_text")
        == expected_quarantined
    )

import re
from pathlib import Path

import pytest

from starloom import jobs
from starloom.cli import main
from tests.support import collect_sorted_rows, write_sources


def test_list_describes_every_job(capsys):
    main(["list"])
    assert [
        line.split()[0] for line in capsys.readouterr().out.splitlines()
    ] == jobs.__all__


def test_docs_list_every_job():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert (
        sorted(re.findall(r"^- \*\*(\w+)\*\*", jobs_doc, re.MULTILINE)) == jobs.__all__
    )


def test_load_can_be_run_queried_and_undone(spark, tmp_path, capsys):
    source_dir = write_sources(tmp_path / "sources", review_form=[(1, "Quality")])
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    output_dir = str(tmp_path / "output")
    run_args = [
        "--source",
        source_dir,
        "--run-date",
        "2021-03-04",
        "--output",
        output_dir,
    ]
    main(["run", "load_dim_site_visit_type", *warehouse_args, *run_args])
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == [
        (-1, "DEFAULT SITE VISIT TYPE"),
        (0, "Quality"),
    ]

    query = "SELECT upper(site_visit_type_name) FROM dim_site_visit_type UNION SELECT last_name FROM dim_person_cur"
    main(["sql", query, *warehouse_args])
    assert {"QUALITY", "DEFAULT PERSON"} <= {
        cell.strip() for cell in capsys.readouterr().out.split("|")
    }

    main(["undo", "dim_site_visit_type", *warehouse_args])
    main(["history", *warehouse_args])
    main(["obsolete", *warehouse_args])
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("undid batch 0", "UNDO: DIM_SITE_VISIT_TYPE", "2021-03-04")
    )
    assert stdout.endswith("warehouse/dim_site_visit_type/batch_sk=0\n")


def test_run_rejects_option_unsupported_by_job():
    with pytest.raises(SystemExit, match="takes no warehouse_dir"):
        main(
            ["run", "event_preview", "--source", "anywhere", "--warehouse", "anywhere"]
        )

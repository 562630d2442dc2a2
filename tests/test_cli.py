"""End-to-end CLI tests, from two input CSV files to the report."""

import pytest
from pyspark.errors import AnalysisException

from loanstrata.catalog import find_queries
from loanstrata.cli import main
from loanstrata.schema import COHORT_MART, EVENTS, REGIONS
from loanstrata.sources.tables import read_table
from tests.builders import EVENT_HEADER
from tests.compare import sample_extract_path


def test_runs_pipeline_layer_by_layer(spark, lake, tmp_path, capsys):
    inputs = {
        EVENTS: EVENT_HEADER
        + "".join(
            f"\n{n},{n},1,1/2/2025,NORTH,9,1,2.5,0.1,{40 * n - 1},12" for n in range(3)
        ),
        REGIONS: "region,macro_region,risk_segment\nNORTH,COAST,LOW\n",
    }
    for source, text in inputs.items():
        file = tmp_path / f"{source}.csv"
        file.write_text(text)
        main(
            [
                "export",
                "--input",
                str(file),
                "--out",
                lake.landing(source),
                "--source",
                source,
                "--batch-size",
                "2",
            ]
        )
    for command in ("ingest", "clean", "marts", "report"):
        main([command, "--root", lake.root])
    main(["clean", "--root", lake.root, "--table", EVENTS, "--day-first"])
    for command in ("compact", "quarantine", "marts", "report"):
        main([command, "--root", lake.root])

    mart_df = read_table(spark, lake.mart(COHORT_MART)).select(
        "cohort_month", "macro_region", "loans", "balance_at_risk"
    )
    assert mart_df.collect() == [("2025-02", "COAST", 3, 5.0)]
    assert "|quarantine_rows|1.0|" in capsys.readouterr().out.replace(" ", "")

    for as_of, expected_count in (("2025-02-01", 0), ("2025-02-02", 3)):
        main(
            [
                "query",
                "loan_state_as_of",
                "--root",
                lake.root,
                "--as-of",
                as_of,
                "--out",
                str(tmp_path / as_of),
            ]
        )
        assert read_table(spark, str(tmp_path / as_of)).count() == expected_count
    main(["query", "landing_file_validation", "--root", lake.root])
    assert capsys.readouterr().out.count("|ok") == 2


def test_list_shows_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == find_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_query_writes_result_and_raises_if_output_exists(spark, tmp_path):
    command = [
        "query",
        "quality_summary",
        "--data",
        sample_extract_path("sf0.001"),
        "--out",
        str(tmp_path / "out"),
    ]
    main(command)
    assert read_table(spark, str(tmp_path / "out")).count() == 3
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(command)

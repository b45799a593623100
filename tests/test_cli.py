"""Test the command-line interface."""

import pytest

from reviewrec import cli
from reviewrec.sources.store import Output
from tests.comparison import assert_same_rows


def test_recommends_for_single_user_from_csv(spark, tmp_path, capsys):
    scores_path = tmp_path / "scores.csv"
    scores_path.write_text(
        "item,user,confidence\nlamp,007,4.5\nkettle,007,5.2\nbolt,7,3\n"
    )
    job_name = "recommend_from_stored_scores"
    args = ["--table", f"stored_scores={scores_path}", "--user", "007"]
    cli.main([job_name, *args, "--output", str(tmp_path)])
    output_df = Output(spark, tmp_path / "results").table(job_name).read()
    assert_same_rows(output_df, [("007", 1, "kettle", 104.0), ("007", 2, "lamp", 90.0)])
    assert "kettle" in capsys.readouterr().out


def test_passes_options_to_job(spark, small_dir, tmp_path):
    args = ["--data", small_dir, "--output", str(tmp_path), "--option", "sizes=[2, 3]"]
    cli.main(["first_reviews", *args])
    output_df = Output(spark, tmp_path / "results").table("first_reviews").read()
    assert_same_rows(output_df.select("position", "prefix"), [(1, 2), (2, 2), (3, 3)])


@pytest.mark.parametrize(
    "mistake", [["--option", "rank=3"], ["--table", "review=x"], ["--table", "x"]]
)
def test_rejects_unknown_option_and_table_names(mistake):
    with pytest.raises(SystemExit):
        cli.main(["pair_ratings", *mistake])


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())

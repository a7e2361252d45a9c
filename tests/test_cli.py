import datetime as dt

import pytest

from clickmill import cli
from clickmill.jobs.commands import COMMANDS
from clickmill.jobs.users.state import TIMER_FIRINGS
from clickmill.sinks.topic import Topic
from tests.support.awkward import log_line
from tests.support.tables import at, values


def test_every_job_has_a_command_with_help(capsys):
    parser = cli.build_parser()
    for job in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job.__name__.replace("_", "-"), "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_parses_durations_and_timestamps():
    assert [
        cli.duration(text).total_seconds() for text in ("500ms", "30s", "10m", "30h")
    ] == [0.5, 30, 600, 108_000]
    assert (
        cli.moment("2025-03-03")
        == cli.moment("2025-03-03T08:00+08:00")
        == dt.datetime(2025, 3, 3, tzinfo=dt.UTC)
    )
    with pytest.raises(ValueError, match="not a duration"):
        cli.duration("30")


def test_stream_resumes_from_checkpoint(spark, tmp_path, work):
    command = f"""clean-access-log --access-log lines:{tmp_path} --host logs.example --output {work.path("clicks")}
        --checkpoint {work.path("checkpoint")} --until caught-up"""
    for user in (1, 2):
        lines = [
            log_line(f"userid={user}&site_id=7", host="logs.example"),
            log_line("userid=3"),
        ]
        (tmp_path / f"{user}.log").write_text("\n".join(lines))
        cli.main(command.split())
    published_df = Topic(work.path("clicks")).read(spark)
    assert values(published_df, "payload") == [
        '{"siteId":7,"userId":1}',
        '{"siteId":7,"userId":2}',
    ]


def test_passes_options_to_job_and_source(spark, tables, work):
    actions = tables.add(
        "app_actions",
        [{"user_id": hour, "arrived_at": at(hours=hour)} for hour in (1, 2)],
    )
    command = f"""fire-timers --app-actions {actions.location} --app-actions-start 2025-03-03T02:00 --every 5m
        --payload 9 --output {work.path("firings")} --checkpoint {work.path("checkpoint")} --until drained"""
    cli.main(command.split())
    assert values(TIMER_FIRINGS.at(work.path("firings")).read(spark)) == [
        (2, at(hours=2, minutes=5), 9)
    ]


def test_prints_or_saves_report(spark, tables, work, capsys):
    actions = tables.add("app_actions", [{"site_id": 7, "user_id": 8}])
    command = [
        "find-hot-keys",
        "--app-actions",
        actions.location,
        "--columns",
        "site_id",
        "user_id",
    ]
    cli.main(command)
    assert "site_id" in capsys.readouterr().out
    cli.main([*command, "--save", work.root])
    assert values(spark.read.parquet(work.root)) == [
        ("site_id", 7, 1, 1),
        ("user_id", 8, 1, 1),
    ]

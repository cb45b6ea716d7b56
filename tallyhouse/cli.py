"""Command-line interface for running jobs. A job's keyword-only parameters are exposed as options."""

import json
from argparse import ArgumentParser, BooleanOptionalAction
from collections.abc import Sequence
from datetime import date
from inspect import Parameter, getdoc, signature

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import JOBS
from tallyhouse.session import build_session
from tallyhouse.sources.snapshot import Snapshot


def sql(
    spark: SparkSession, input_dir: str, *, query: str = "SHOW TABLES"
) -> DataFrame:
    """Run any Spark SQL query on the tables of a folder."""
    Snapshot(spark, input_dir).create_views()
    return spark.sql(query)


COMMANDS = {**JOBS, "sql": sql}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallyhouse", description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in COMMANDS.items():
        summary = getdoc(job).splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=getdoc(job))
        subparser.add_argument(
            "--input",
            dest="input_dir",
            required=True,
            help="input tables, or an earlier output",
        )
        params = signature(job).parameters
        if "output_dir" in params:
            subparser.add_argument(
                "--output",
                dest="output_dir",
                required=True,
                help="folder to publish tables to",
            )
        subparser.add_argument(
            "--result",
            help="new folder for the result as Parquet; without it, a few rows are shown",
        )
        for param in params.values():
            if param.kind is Parameter.KEYWORD_ONLY:
                flag = f"--{param.name.replace('_', '-')}"
                subparser.add_argument(
                    flag,
                    default=param.default,
                    help="default: %(default)s",
                    **_get_argument_kwargs(param),
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = COMMANDS[options.pop("job")]
    result_dir = options.pop("result")
    result_df = job(build_session(), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=60)


def _get_argument_kwargs(param: Parameter) -> dict:
    """Return the `add_argument` kwargs that parse an option into the type of its default value."""
    default_type = type(param.default)
    if default_type is bool:
        return {"action": BooleanOptionalAction}
    if issubclass(default_type, date):
        return {"type": default_type.fromisoformat}
    return {"type": json.loads if default_type is dict else default_type}

"""Command-line interface: `python -m loadbay JOB EXPORT_DIR --store-dir DIR [options]`."""

import argparse
import inspect
import typing
from collections.abc import Sequence
from datetime import datetime
from types import NoneType, UnionType

from pyspark.sql import SparkSession

from loadbay.catalog import jobs
from loadbay.operators.requests import Namespaces


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job, then write its result to `--output` or show the first rows of it."""
    options = vars(parser().parse_args(arguments))
    job_name = options.pop("job")
    output_dir = options.pop("output")
    if "namespaces" in options:
        options["namespaces"] = Namespaces(*options["namespaces"])
    spark = SparkSession.builder.appName(f"loadbay {job_name}").getOrCreate()
    result_df = jobs()[job_name](spark, **options)
    if output_dir is None:
        result_df.show()
    else:
        result_df.write.parquet(output_dir)


def parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    root_parser = argparse.ArgumentParser(prog="loadbay", description=main.__doc__)
    subparsers = root_parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "export_dir", help="folder of the exported Parquet tables"
        )
        subparser.add_argument(
            "--store-dir", help="folder for stored tables; without it, a trial run"
        )
        subparser.add_argument("--output", help="new folder for the result as Parquet")
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                flag = "--" + param.name.replace("_", "-")
                subparser.add_argument(
                    flag, default=param.default, **_argparse_options(param)
                )
    return root_parser


def _argparse_options(param: inspect.Parameter) -> dict:
    """Derive `add_argument` options from a parameter's type annotation."""
    annotation = param.annotation
    if isinstance(annotation, UnionType):
        (annotation,) = set(typing.get_args(annotation)) - {NoneType}
    if annotation is bool:
        return {"action": "store_true"}
    if annotation is datetime:
        # A scheduled job must never fall back to a hard-coded date.
        return {"type": datetime.fromisoformat, "required": param.default is not None}
    if annotation is Namespaces:
        return {
            "nargs": 3,
            "metavar": tuple(field.upper() for field in Namespaces._fields),
        }
    if typing.get_origin(annotation) is Sequence:
        return {"nargs": "+", "type": typing.get_args(annotation)[0]}
    return {"type": annotation}

"""Command-line interface for listing, describing and running jobs."""

import argparse
import dataclasses
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from types import ModuleType, NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from tallyhouse.catalog import SUBJECTS, collect_jobs
from tallyhouse.session import build_session

_TEXT_PARSERS: dict[type, Callable[[str], Any]] = {
    str: str,
    int: int,
    float: float,
    Decimal: Decimal,
    bool: {"true": True, "false": False}.__getitem__,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: lambda seconds: timedelta(seconds=float(seconds)),
}


def _convert(value: Any, type_hint: Any) -> Any:
    """Convert a command-line string, or a nested JSON value, to the parameter's annotated type."""
    if get_origin(type_hint) is UnionType:
        return (
            None
            if value is None
            else _convert(
                value, next(t for t in get_args(type_hint) if t is not NoneType)
            )
        )
    if type_hint in _TEXT_PARSERS:
        return _TEXT_PARSERS[type_hint](
            value if isinstance(value, str) else json.dumps(value)
        )
    value = json.loads(value) if isinstance(value, str) else value
    if dataclasses.is_dataclass(type_hint):
        return type_hint(
            **{
                name: _convert(field, get_type_hints(type_hint)[name])
                for name, field in value.items()
            }
        )
    if get_origin(type_hint) is Mapping:
        return {
            name: _convert(entry, get_args(type_hint)[1])
            for name, entry in value.items()
        }
    if get_origin(type_hint) is Sequence:
        return tuple(_convert(element, get_args(type_hint)[0]) for element in value)
    raise TypeError(f"a {type_hint} can be passed from Python only")


def parse_options(job: Callable, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` strings into keyword arguments for a job."""
    type_hints, options = get_type_hints(job), {}
    valid_names = list(inspect.signature(job).parameters)[2:]
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in valid_names:
            raise ValueError(
                f"{job.__name__} has no option {name!r}; it has: {', '.join(valid_names) or 'none'}"
            )
        try:
            options[name] = _convert(raw_value, type_hints[name])
        except (
            ValueError,
            TypeError,
            KeyError,
            AttributeError,
            ArithmeticError,
        ) as error:
            raise ValueError(f"cannot use {raw_value!r} as {name}: {error}") from error
    return options


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Warehouse, brokerage and cost analytics."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list all jobs")
    commands.add_parser("describe", help="show a job's options").add_argument(
        "job", choices=jobs, metavar="job"
    )
    run = commands.add_parser(
        "run", help="run a job and show the first rows of its result"
    )
    run.add_argument("job", choices=jobs, metavar="job")
    run.add_argument("data_dir", help="the folder of the raw tables")
    run.add_argument(
        "options",
        nargs="*",
        metavar="name=value",
        help="lists and records as JSON, durations in seconds",
    )
    run.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new folder instead",
    )
    run.add_argument(
        "--format", default="parquet", choices=("parquet", "orc", "json", "csv")
    )
    return parser


def main(
    argv: Sequence[str] | None = None, subjects: Sequence[ModuleType] = SUBJECTS
) -> None:
    """Run the CLI for the jobs exported by the ``subjects`` packages."""
    jobs = collect_jobs(subjects)
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        for subject in subjects:
            print(f"\n{subject.__doc__.splitlines()[0]}")
            for name in subject.__all__:
                print(f"  {name:31}{jobs[name].__doc__.splitlines()[0]}")
        return
    job = jobs[args.job]
    if args.command == "describe":
        print(inspect.getdoc(job))
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            print(f"  {parameter.name} = {parameter.default!r}")
        return
    try:
        options = parse_options(job, args.options)
    except ValueError as error:
        parser.error(str(error))
    result_df = job(build_session(), args.data_dir, **options)
    if args.save:
        result_df.write.save(args.save, args.format, header=True)
    else:
        result_df.show()

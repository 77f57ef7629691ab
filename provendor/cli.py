"""Run a report, job or stream on a folder of tables."""

import argparse
import dataclasses
import inspect
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from provendor.catalog import COMMANDS_BY_CATEGORY
from provendor.session import build_session
from provendor.sources.csv_files import write_csv
from provendor.sources.json_files import write_records
from provendor.sources.scratch import scratch_scope

_WRITERS = {
    "parquet": lambda df, path: df.write.parquet(path),
    "csv": write_csv,
    "json": write_records,
}
_ARGUMENT_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    object: str,
}

CommandGroups = Mapping[str, Sequence[Callable[..., DataFrame]]]


def main(
    argv: Sequence[str] | None = None, topics: CommandGroups = COMMANDS_BY_CATEGORY
) -> None:
    """Run a command and show or save its result. Exit with an error message on invalid arguments or missing input."""
    parser = build_parser(topics)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("provendor").setLevel(logging.INFO)
    func = _index_commands_by_name(topics)[args.command]
    with scratch_scope():
        try:
            kwargs = {
                param.name: _resolve_argument(param, args)
                for param in _get_command_parameters(func)
            }
            result_df = func(build_session(args.master, dict(args.conf)), **kwargs)
        except (FileNotFoundError, ValueError) as error:
            parser.exit(1, f"{parser.prog}: {error}\n")
        if args.save:
            _WRITERS[args.format](result_df, args.save)
        else:
            result_df.show(args.show, truncate=False)


def build_parser(
    topics: CommandGroups = COMMANDS_BY_CATEGORY,
) -> argparse.ArgumentParser:
    """Build one subcommand per catalog entry, with options derived from its parameters and config dataclass fields."""
    parser_kwargs = {
        "formatter_class": argparse.RawDescriptionHelpFormatter,
        "allow_abbrev": False,
    }
    parser = argparse.ArgumentParser(
        prog="provendor",
        description=__doc__,
        epilog=_format_command_overview(topics),
        **parser_kwargs,
    )
    subparsers = parser.add_subparsers(
        dest="command", metavar="COMMAND", required=True, help="one of those below"
    )
    for name, func in _index_commands_by_name(topics).items():
        subparser = subparsers.add_parser(
            name, description=inspect.getdoc(func), **parser_kwargs
        )
        for param in _get_command_parameters(func):
            if dataclasses.is_dataclass(param.default):
                group = subparser.add_argument_group(
                    param.name, inspect.getdoc(param.default)
                )
                for field, field_type in typing.get_type_hints(
                    param.annotation
                ).items():
                    group.add_argument(
                        _to_cli_flag(field),
                        **_get_argparse_kwargs(
                            field_type, getattr(param.default, field)
                        ),
                    )
            else:
                subparser.add_argument(
                    _to_cli_flag(param.name),
                    **_get_argparse_kwargs(param.annotation, param.default),
                )
        common_group = subparser.add_argument_group("result and session")
        common_group.add_argument(
            "--save", metavar="PATH", help="write the whole result to this new folder"
        )
        common_group.add_argument(
            "--format",
            choices=_WRITERS,
            default="parquet",
            help="for --save; default: parquet",
        )
        common_group.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print without --save",
        )
        common_group.add_argument(
            "--master",
            help="Spark master; by default that of spark-submit, or this machine",
        )
        common_group.add_argument(
            "--conf",
            metavar="NAME=VALUE",
            type=_setting,
            action="append",
            default=[],
            help="a Spark setting",
        )
    return parser


def _index_commands_by_name(
    topics: CommandGroups,
) -> dict[str, Callable[..., DataFrame]]:
    return {func.__name__: func for funcs in topics.values() for func in funcs}


def _format_command_overview(topics: CommandGroups) -> str:
    lines = []
    for category, funcs in topics.items():
        lines += [
            f"{category}:",
            *(f"  {f.__name__:<29} {inspect.getdoc(f).splitlines()[0]}" for f in funcs),
            "",
        ]
    return "\n".join(lines).replace("``", "")


def _get_command_parameters(func: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return a command's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(func, eval_str=True).parameters.values())[1:]


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not of the form NAME=VALUE")
    return name, value


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _get_argparse_kwargs(arg_type: type, default: object) -> dict:
    """Return the ``add_argument`` keyword arguments for a type annotation and default value."""
    if isinstance(arg_type, types.UnionType):
        (arg_type,) = set(typing.get_args(arg_type)) - {types.NoneType}
    if default is inspect.Parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {
            "default": default,
            "help": None if default in (None, ()) else "default: %(default)s",
        }
    if arg_type is bool:
        return {**kwargs, "action": argparse.BooleanOptionalAction}
    if typing.get_origin(arg_type) is Sequence:
        kwargs, (arg_type,) = {**kwargs, "nargs": "*"}, typing.get_args(arg_type)
    return {**kwargs, "type": _ARGUMENT_PARSERS.get(arg_type, arg_type)}


def _resolve_argument(param: inspect.Parameter, args: argparse.Namespace) -> object:
    if dataclasses.is_dataclass(param.default):
        fields = dataclasses.fields(param.default)
        return dataclasses.replace(
            param.default, **{field.name: getattr(args, field.name) for field in fields}
        )
    return getattr(args, param.name)

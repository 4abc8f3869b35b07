"""Generate command-line options from a job's signature so that the two stay in sync."""

from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable
from dataclasses import is_dataclass
from datetime import date
from inspect import Parameter, signature
from operator import attrgetter

_ARGPARSE_KWARGS_BY_TYPE = {
    str: {"type": str},
    str | None: {"type": str},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    bool: {"action": BooleanOptionalAction},
    tuple[str, ...]: {"nargs": "*"},
}


def add_options(
    parser: ArgumentParser,
    function: Callable,
    prefix: str = "",
    defaults: object = None,
) -> Callable[[Namespace], dict]:
    """Add a command-line option for each parameter of ``function`` that has a supported type.

    Dataclass parameters expand to one option per field. If the parameter is required, its name
    prefixes those options, as in ``--pages-folder``. The caller must supply parameters of any
    other type.

    Returns a function that converts the parsed arguments to keyword arguments for ``function``.
    """
    getters = {}
    for name, parameter in signature(function).parameters.items():
        param_type = parameter.annotation
        default = getattr(defaults, name, parameter.default)
        required = default is Parameter.empty
        if is_dataclass(param_type):
            get_kwargs = add_options(
                parser, param_type, f"{name}-" if required else "", default
            )
            getters[name] = _make_dataclass_factory(param_type, get_kwargs)
        elif param_type in _ARGPARSE_KWARGS_BY_TYPE:
            option = parser.add_argument(
                f"--{prefix}{name}".replace("_", "-"),
                required=required,
                default=default,
                help="required" if required else "default: %(default)s",
                **_ARGPARSE_KWARGS_BY_TYPE[param_type],
            )
            getters[name] = attrgetter(option.dest)
    return lambda args: {name: getter(args) for name, getter in getters.items()}


def _make_dataclass_factory(
    cls: type, get_kwargs: Callable[[Namespace], dict]
) -> Callable[[Namespace], object]:
    return lambda args: cls(**get_kwargs(args))

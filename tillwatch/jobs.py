"""Job discovery.

A job is a public function whose only required parameters are `spark` and `source` and that returns a DataFrame.
Any job defined in a module of the packages listed here is automatically available from the CLI.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES = "analysis groups history loads measures models quality reports sketches streaming".split()


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    returns_dataframe = inspect.signature(function).return_annotation is DataFrame
    return (
        required == ["spark", "source"]
        and returns_dataframe
        and not function.__name__.startswith("_")
    )


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by function name, in module order."""
    packages = (importlib.import_module(f"tillwatch.{name}") for name in _PACKAGES)
    modules = (
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in packages
        for module_info in pkgutil.iter_modules(package.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def accepts_parameter(job: Job, parameter: str) -> bool:
    """Return whether the job accepts the given parameter, such as `settings` or `output_dir`."""
    return parameter in inspect.signature(job).parameters

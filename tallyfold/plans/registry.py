"""Job discovery for lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyfold import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions that require only ``spark`` and ``data_dir`` and return a DataFrame."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and _is_job(inspect.signature(function))
    }


def _is_job(signature: inspect.Signature) -> bool:
    required_params = [
        p.name for p in signature.parameters.values() if p.default is p.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )

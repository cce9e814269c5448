"""Reports by name, for the command line."""

from __future__ import annotations

from hosiery.plans import analytics, ingest, purchases, results, sales, shop_tables, socks, suppliers, windows

_MODULES = [sales, windows, suppliers, socks, purchases, ingest, results, analytics, shop_tables]


def reports() -> dict:
    """Every public ``(spark, data_dir) -> DataFrame`` report of the plans."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            code = fn.__code__
            params = list(code.co_varnames[:code.co_argcount])
            required = code.co_argcount - len(fn.__defaults__ or ())
            if params[:2] == ["spark", "data_dir"] and required == 2:
                found[name] = fn
    return found

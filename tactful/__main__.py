"""Run one job from the command line.

    python -m tactful <job> <root> [--out PATH] [--show N] [--cores N]

``<job>`` is any public function of a ``tactful.plans`` module taking
(spark, root); ``--out`` writes the result as Parquet, otherwise ``--show``
rows are printed.  ``python -m tactful --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from pyspark.sql import DataFrame

import tactful.plans as plans_pkg


def jobs() -> dict:
    found = {}
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        mod = importlib.import_module(f"tactful.plans.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            if (fn.__module__ == mod.__name__ and not name.startswith("_") and returns_frame
                    and list(sig.parameters)[:2] == ["spark", "root"]):
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="tactful")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--cores", type=int, default=8)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(f"{n}: {(f.__doc__ or '').strip().splitlines()[0]}" for n, f in sorted(registry.items())))
        return
    from tactful.session import local_session

    spark = local_session(cores=args.cores)
    result = registry[args.job](spark, args.root)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()

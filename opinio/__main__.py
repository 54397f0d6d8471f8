"""Run one job from the command line.

    python -m opinio <job> <tables_dir> [--out PATH] [--master local[*]] [--show N]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet to that path, which must not exist yet. ``python -m opinio --list``
prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from opinio.plans import corpus, feed, linear, neural, reports, runs, selection

MODULES = (corpus, reports, runs, feed, linear, selection, neural)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            extra_required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and [p.name for p in params[:2]] == ["spark", "tables_dir"]
                    and not extra_required and sig.return_annotation in ("DataFrame", "'DataFrame'")):
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m opinio", description="Run one opinio job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; use --list")
    from opinio.session import build_session
    spark = build_session(args.master)
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()

"""Run one report from the command line.

    python -m applogkit <report> <base_dir> [--out PATH] [--master URL] [--show N]

``base_dir`` holds the tables as ``<table>.parquet``. With ``--out`` the result
is written as Parquet (overwriting PATH); otherwise the first rows are printed.
``python -m applogkit --list`` prints the report names.

    python -m applogkit --live CONFIG.json [--master URL]

runs the live city counter and the raw archiver until the process is interrupted or
terminated; the batches that are running then are finished first (see ``streaming.live``).
"""

from __future__ import annotations

import argparse
import signal
import sys

from applogkit.plans import history, messages, streams, tables

_MODULES = (messages, history, tables, streams)


def reports() -> dict:
    """Report name -> function (spark, base_dir) over the plan modules."""
    found = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "base_dir") and fn.__code__.co_argcount == 2):
                found.setdefault(name, fn)
    return found


def run_live(config_path: str, master: str) -> int:
    """Run both live jobs; a request to terminate counts as an interrupt."""
    from applogkit.session import build_session
    from applogkit.streaming import live

    config = live.LiveConfig.read(config_path)
    signal.signal(signal.SIGTERM, signal.default_int_handler)
    live.run_until_stopped(build_session(master), config)
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="applogkit", description="Run one app-log report.")
    parser.add_argument("report", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--live", metavar="CONFIG")
    args = parser.parse_args(argv)
    if args.live:
        return run_live(args.live, args.master)
    available = reports()
    if args.list or not args.report:
        print("\n".join(sorted(available)))
        return 0
    if args.report not in available or not args.base_dir:
        parser.error(f"unknown report {args.report!r} or missing base_dir; see --list")
    from applogkit.session import build_session

    spark = build_session(args.master)
    df = available[args.report](spark, args.base_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

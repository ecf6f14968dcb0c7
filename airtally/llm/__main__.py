"""``python -m airtally.llm NAME --data FOLDER``: run one of the corpus entry points."""

import argparse
import inspect
from collections.abc import Sequence

from airtally.llm import queries
from airtally.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named entry point and show or save its result."""
    entry_points = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__ and name[0] != "_"
    }
    parser = argparse.ArgumentParser(
        prog="airtally.llm",
        epilog="\n".join(
            f"{name:24}{function.__doc__}" for name, function in entry_points.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=entry_points, metavar="name")
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--state", help="folder of the token rollup or secret ledger to continue"
    )
    parser.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )
    args = parser.parse_args(argv)

    function = entry_points[args.name]
    if args.state and "state_dir" not in inspect.signature(function).parameters:
        parser.error(f"{args.name} keeps no state")
    state_kwargs = {"state_dir": args.state} if args.state else {}
    result_df = function(build_session(), args.data, **state_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()

"""Run a corpus processing query on the tables in a data directory."""

import argparse

from roomtally import cli
from roomtally.registry import discover_queries

if __name__ == "__main__":
    parser = argparse.ArgumentParser(prog="roomtally.llm", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    cli.execute(
        cli.parse_args_with_queries(
            parser, commands, discover_queries("roomtally.llm.queries"), None
        )
    )

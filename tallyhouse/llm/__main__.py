"""CLI entry point for the ``tallyhouse.llm`` jobs."""

from tallyhouse import llm
from tallyhouse.cli import main

main(subjects=[llm])

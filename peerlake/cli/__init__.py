"""The `peerlake` command: one subcommand per job, for a scheduler to call."""

from peerlake.cli import lake, ledger, streams, tools
from peerlake.cli.program import Program

_PROGRAM = Program(
    "peerlake",
    __doc__,
    (*lake.COMMANDS, *ledger.COMMANDS, *streams.COMMANDS, *tools.COMMANDS),
)
build_parser = _PROGRAM.parser
main = _PROGRAM.run

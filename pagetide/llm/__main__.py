"""CLI entry point. Run ``python -m pagetide.llm --help`` to list the commands."""

from pagetide.llm.commands import main

main()

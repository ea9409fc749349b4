"""Command-line interface: ``weekpulse <command> --lake <folder>``."""

import logging
import sys
from collections.abc import Sequence

from weekpulse.cli.arguments import build_parser

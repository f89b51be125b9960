"""Column functions that shape a chat client event into a chat record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sender_nick(source: Column | str) -> Column:
    """The nick in a sender prefix `nick!ident@host`: the text before the first "!", or the
    whole prefix when it has none (a bare server name)."""
    return F.substring_index(_col(source), "!", 1)


def message_body(arguments: Column | str) -> Column:
    """The message text of an event: its first argument exactly as received; null when there
    are no arguments."""
    return F.get(_col(arguments), 0)


def channel_key(channel: Column | str) -> Column:
    """Channel names compare ignoring letter case."""
    return F.lower(_col(channel))

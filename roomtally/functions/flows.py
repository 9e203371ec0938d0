"""Parse and format bot flows, which are exported as ``Start->Menu->Pay``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtally.schema import FLOW_SEPARATOR


def last_step(flow: Column) -> Column:
    """Return the untrimmed text after the last separator, or the whole flow if there is none."""
    return F.substring_index(flow, FLOW_SEPARATOR, -1)


def flow_steps(flow: Column) -> Column:
    """Split a flow into ordered steps, trimming spaces and dropping empty steps."""
    return F.array_remove(F.split(F.trim(flow), f"(?:(?<! ) +)?{FLOW_SEPARATOR} *"), "")


def format_flow_path(steps: Column) -> Column:
    """Join an array of steps into a flow string."""
    return F.array_join(steps, FLOW_SEPARATOR)

"""The HTML shown when a station marker is clicked."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landloom.functions.times import format_utc_timestamp

# Popup template: station, city and a table with one row per reading.
POPUP_FORMAT = (
    "<b>%s</b><br>%s<br>"
    '<table border="1" cellspacing="0" cellpadding="3" style="margin-top:4px">'
    "<tr><th>Pollutant</th><th>Value</th><th>Timestamp (UTC)</th></tr>"
    "%s</table>"
)
ROW_FORMAT = "<tr><td>%s</td><td>%s %s</td><td>%s</td></tr>"


def escape_html(column: str) -> Column:
    """Escape text for use between HTML tags. Null becomes an empty string."""
    return F.expr(
        f"replace(replace(replace(coalesce({column}, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
    )


def two_decimals(value: str) -> Column:
    """Format a double to two decimals, rounding half away from zero, or as 'nan' (also for null), 'inf' or '-inf'."""
    return F.expr(f"""
        CASE WHEN {value} IS NULL OR isnan({value}) THEN 'nan'
             WHEN {value} = double('inf') THEN 'inf'
             WHEN {value} = double('-inf') THEN '-inf'
             ELSE format_string('%.2f', {value}) END""")


def popup_row(pollutant: str, value: str, unit: str, timestamp: str) -> Column:
    """Render a reading as an HTML table row."""
    formatted_time = F.coalesce(format_utc_timestamp(timestamp), F.lit(""))
    return F.format_string(
        ROW_FORMAT,
        escape_html(pollutant),
        two_decimals(value),
        escape_html(unit),
        formatted_time,
    )


def popup(location: str, city: str, rows_html: str) -> Column:
    """Render the full popup from already concatenated HTML table rows."""
    return F.format_string(
        POPUP_FORMAT, escape_html(location), escape_html(city), rows_html
    )

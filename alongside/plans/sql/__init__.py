"""Reference DuckDB queries that define the expected query results in tests. They are not optimized for scale.

`NAME.sql` implements the query NAME over views named after the tables of a dataset. In a statement, `$OTHER`
expands to the contents of `OTHER.sql`. Files that start with an underscore are shared fragments, which read
relations defined by the including statement.
"""

from __future__ import annotations

import re
from pathlib import Path
from string import Template

# Macros that the statements call like functions. They are expanded inline, so a statement needs no setup.
SQL_MACROS = {
    "utc": "make_timestamp(epoch_us({0}))",
    "seconds_from": "((epoch_us({1}) - epoch_us({0})) / 1e6)",
    "minutes_from": "((epoch_us({1}) - epoch_us({0})) // 60000000)",
    "haversine_km": (
        "(12742 * asin(sqrt(greatest(0, least(1, pow(sin(radians({2} - {0}) / 2), 2)"
        " + cos(radians({0})) * cos(radians({2})) * pow(sin(radians({3} - {1}) / 2), 2))))))"
    ),
    "cell_text": (
        "(if(signbit({0}), '-', '+') || lpad(round(abs({0})::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR, 6, '0'))"
    ),
    "id_of": (
        "md5(unhex(array_to_string([printf('%02x', if(unicode(letter) < 256, unicode(letter), 63)) FOR letter IN"
        " string_split('encounter|' || {0} || '|' || {1}"
        " || strftime(make_timestamp(epoch_us({2})), '|%Y-%m-%d %H:%M:%S'), '')], '')))"
    ),
}


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Return the fully rendered statements in this folder and `extra_folders`, keyed by name."""
    folders = (Path(__file__).parent, *extra_folders)
    templates = {
        file.stem: file.read_text("utf-8")
        for folder in folders
        for file in sorted(folder.glob("*.sql"))
    }
    return {
        name: _expand_macros(_render_statement(name, templates))
        for name in templates
        if not name.startswith("_")
    }


def _render_statement(name: str, templates: dict[str, str]) -> str:
    template = Template(templates[name])
    return template.substitute(
        {ref: _render_statement(ref, templates) for ref in template.get_identifiers()}
    )


def _expand_macros(sql: str) -> str:
    macro_pattern = re.compile(rf"\b({'|'.join(SQL_MACROS)})\(([^()]*)\)")
    return macro_pattern.sub(
        lambda match: SQL_MACROS[match[1]].format(*match[2].split(", ")), sql
    )

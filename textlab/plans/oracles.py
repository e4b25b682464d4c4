"""SQL statements of what the jobs return, for checking them against an independent engine.

Each ``sql/<job>.sql`` file is DuckDB SQL over views named after the tables
(``petition_posts``, ``petition_votes``, ``petition_exports``, ``stop_terms``). A file whose
first line is ``-- include: <name> [<name> ...]`` starts with the shared common-table
expressions of those ``sql/<name>.sql`` files, in order.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _expand(name: str) -> str:
    return _with_includes((SQL_DIR / f"{name}.sql").read_text().splitlines())


def _with_includes(lines: list[str]) -> str:
    if lines and lines[0].startswith("-- include:"):
        shared = lines[0].split(":", 1)[1].split()
        prefix = ",\n".join("\n".join(line for line in (SQL_DIR / f"{part}.sql").read_text().splitlines()
                                      if not line.startswith("--")) for part in shared)
        body = "\n".join(lines[1:]).strip()
        if body.startswith(","):
            # The job adds its own common-table expressions after the shared ones.
            head, _, tail = body.partition("\nSELECT")
            return f"WITH {prefix}\n{head}\nSELECT{tail}"
        return f"WITH {prefix}\n{body}"
    return "\n".join(lines)


def load() -> dict[str, str]:
    """All oracle statements by job name."""
    return {p.stem: _expand(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}


ORACLES = load()

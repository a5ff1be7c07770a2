"""Load SQL templates and bind their placeholders."""

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from lakeloom.errors import InvalidTemplate
from lakeloom.functions.common import quote_text
from lakeloom.functions.templates import PLACEHOLDER_REGEX
from lakeloom.plans.job import LoadJob
from lakeloom.sources import files

# Templates follow ANSI SQL, where "name" is an identifier rather than a string literal.
TEMPLATE_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}

_TOKEN_PATTERN = re.compile(
    rf"""
      (?P<comment> --[^\n]* | /\*(?!\+).*?\*/ )
    | (?P<unsized_varchar> \bas\s+varchar(?=\s*\)) )
    | '(?:[^'\\]|\\.|'')*' | "[^"]*" | `[^`]*` | (?<!\w)\w*(?:{PLACEHOLDER_REGEX}\w*)+
    """,
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_STANDALONE_PLACEHOLDER = re.compile(rf"'?{PLACEHOLDER_REGEX}'?")
_FIRST_CTE = re.compile(r"\N{BYTE ORDER MARK}?\s*WITH\s+\w+\s+AS\s*\(", re.IGNORECASE)


@dataclass(frozen=True)
class Template:
    """A Spark SQL query with `{name}` placeholders, evaluated once per period.

    A standalone placeholder, quoted or not, is bound as a string literal. A placeholder embedded in
    a longer literal or an identifier is substituted without quotes. Other braces, as in `[0-9]{4}`,
    are left unchanged.
    """

    text: str

    @property
    def variables(self) -> set[str]:
        """The names of the placeholders."""
        return set(re.findall(PLACEHOLDER_REGEX, self.text))

    def require(self, known_variables: Iterable[str]) -> None:
        """Raise `InvalidTemplate` if any placeholder is not a known variable."""
        unknown = sorted(self.variables.difference(known_variables))
        if unknown:
            raise InvalidTemplate(
                f"The template uses unknown variables: {', '.join(unknown)}"
            )

    def bind(self, values: Mapping[str, str]) -> str:
        """Render the query for one period. Values may be any string, except when used in an identifier."""
        self.require(values)

        def render_embedded(token: str, name: str) -> str:
            if token.startswith("'"):
                return quote_text(values[name])[1:-1]
            if not re.fullmatch(r"[\w-]+", values[name]):
                raise InvalidTemplate(
                    f"{values[name]!r} cannot be part of the name {token}"
                )
            return values[name]

        return self._with_values(lambda name: quote_text(values[name]), render_embedded)

    def correlate(self, get_column: Callable[[str], str]) -> str | None:
        """Return the query with placeholders replaced by column references, or None if any is embedded."""
        query = self._with_values(get_column, lambda _, name: f"{{{name}}}")
        return None if re.search(PLACEHOLDER_REGEX, query) else query

    def split_at_first_cte(self) -> tuple[str, str, str]:
        """Split the template into the text before the first CTE's body, the body, and the text after it."""
        # Mask comments, literals and quoted identifiers so that parentheses inside them are ignored.
        masked = _TOKEN_PATTERN.sub(
            lambda token: (" " if token["comment"] else "_") * len(token[0]), self.text
        )
        if cte_match := _FIRST_CTE.match(masked):
            start, depth = cte_match.end(), 1
            for end, char in enumerate(masked[start:], start):
                depth += (char == "(") - (char == ")")
                if depth == 0:
                    return self.text[:start], self.text[start:end], self.text[end:]
        raise InvalidTemplate("The template does not begin with WITH name AS (...)")

    def _with_values(
        self,
        render_value: Callable[[str], str],
        render_embedded: Callable[[str, str], str],
    ) -> str:
        def rewrite_token(token: re.Match) -> str:
            if token["comment"]:
                return " "
            if token["unsized_varchar"]:
                return "AS STRING"
            if standalone := _STANDALONE_PLACEHOLDER.fullmatch(token[0]):
                return render_value(standalone[1])
            return re.sub(
                PLACEHOLDER_REGEX,
                lambda match: render_embedded(token[0], match[1]),
                token[0],
            )

        return (
            _TOKEN_PATTERN.sub(rewrite_token, self.text)
            .lstrip("\N{BYTE ORDER MARK}")
            .rstrip("; \t\r\n")
        )


def ensure_sql_extension(path: str) -> str:
    """Append the `.sql` extension to the path if it is missing."""
    return path if path.lower().endswith(".sql") else f"{path}.sql"


def resolve_template(spark: SparkSession, job: LoadJob) -> Template:
    """Build a template from the job's inline SQL if set, otherwise from its SQL file."""
    if job.sql is not None:
        return Template(job.sql)
    path = ensure_sql_extension(job.sql_path)
    if not files.exists(spark, path):
        raise InvalidTemplate(f"There is no SQL file at {path}")
    return Template(files.read_text(spark, path))

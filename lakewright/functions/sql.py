"""DuckDB SQL expressions shared by several jobs."""

# Each date format is a pair of a validation regex and a DuckDB strptime format.
ISO_DATE = (r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d")
ISO_TIME = (r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", "%Y-%m-%dT%H:%M:%S")
SQL_TIME = (r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S")
ALL_FORMATS = (
    ISO_DATE,
    (r"\d{8}", "%Y%m%d"),
    ISO_TIME,
    SQL_TIME,
    (r"\d\d/\d\d/\d{4}", "%d/%m/%Y"),
)


def parse_timestamp(text: str, *formats: tuple[str, str]) -> str:
    parse_exprs = (
        f"CASE WHEN regexp_full_match({text}, '{regex}') THEN try_strptime({text}, '{date_format}') END"
        for regex, date_format in formats
    )
    # DuckDB accepts year 0, which is not a valid calendar year.
    return f"[moment FOR moment IN [coalesce({', '.join(parse_exprs)})] IF year(moment) > 0][1]"


def extract_words(text: str) -> str:
    return rf"regexp_extract_all(translate(lower({text}), 'áéíóúüñ', 'aeiouun'), '[\pL\pN]+')"


def folded(text: str) -> str:
    return f"nullif(array_to_string({extract_words(text)}, ' '), '')"


def sum_money(amount: str) -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(28, 2)"

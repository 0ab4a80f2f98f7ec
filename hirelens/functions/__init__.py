"""Row-level helpers: column expressions and the HTML parser."""

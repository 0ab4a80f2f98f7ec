"""Job board configuration: URL templates and page selectors."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Board:
    """URL templates and selectors for a job board. Pass a modified copy when the site changes.

    A selector is ``tag`` or ``tag.class``. In a selector path, each step takes the first
    matching descendant.
    """

    # Formatted with the country's host prefix and the lower-cased position.
    search_address: str = "https://%s.example.com/jobs?q=%s&sort=date"
    last_day_filter: str = "&fromage=1"
    offset_parameter: str = "&start="
    cards_per_page: int = 10
    # An out-of-range offset makes the board return the last page, which gives the page count.
    probe_offset: int = 1000

    pagination: str = "ul.pagination-list"
    card: str = "div.job_seen_beacon"
    card_title: str = "td.resultContent div h2 a"
    card_location: str = "div.companyLocation"
    card_company: str = "span.companyName"
    card_age: str = "span.date"
    card_link: str = "table tbody tr td div h2 a"
    description: str = "div.jobsearch-jobDescriptionText"
    # Screen-reader text embedded in the age label.
    age_caption: str = "Posted"


DEFAULT_BOARD = Board()

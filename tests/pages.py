"""Builders for result pages in the portal's three formats. All markup and adverts are synthetic."""

import datetime
import json

from tests.support import NOON


def advert(listing_id: str, price: str = "1.5 Cr", **overrides) -> dict:
    return {"id": listing_id, "priceD": price, "caSqFt": 1500, **overrides}


def state_script(records: list) -> str:
    return f"<script>window.SERVER_PRELOADED_STATE_ = {json.dumps({'searchResult': records})};</script>"


def next_data_script(**sections: list) -> str:
    document = {
        "props": {
            "pageProps": {
                name: {"results": records} for name, records in sections.items()
            }
        }
    }
    return f'<script type="application/json" id="__NEXT_DATA__">{json.dumps(document)}</script>'


def card(title: str, price: str, **summaries: str) -> str:
    summary_html = "".join(
        f'<div data-summary="{name.replace("_", "-")}"><div>Label</div>'
        f'<div class="srp__card__summary--value">{value}</div></div>'
        for name, value in summaries.items()
    )
    return (
        f'<div class="wide srp__card"><h2 class="srp__card--title">{title}</h2>{summary_html}'
        f'<div class="srp__card__price--amount">{price}</div></div>'
    )


def make_page(
    page_id: int,
    html: str | None,
    hours: float = 0,
    city: str = "pune",
    page_num: int = 1,
) -> dict:
    """Build a result_pages row fetched `hours` hours after NOON."""
    fetched_at = NOON + datetime.timedelta(hours=hours)
    return {
        "page_id": page_id,
        "city": city,
        "page_num": page_num,
        "fetched_at": fetched_at,
        "html": html,
    }


# Truncated JSON, JSON with trailing data, a card after invalid markup, and numbers in scientific notation.
MALFORMED_PAGES = [
    make_page(101, state_script([advert("cut")])[:-20]),
    make_page(102, state_script([advert("trailing")]).replace("};<", '},"more":1;<')),
    make_page(103, "<![foo[ x ]]>" + card("Flat", "80 Lac", carpet_area="900 sqft")),
    make_page(104, state_script([advert(1e21, caSqFt=2.5e20)])),
]

"""Business constants of the advertising report.

These values decide which rows count and how they are labelled, so every
module reads them from here.  Functions take them as default arguments, so a
caller can override any of them.
"""

from datetime import date
from decimal import Decimal

# Campaign names containing any of these terms (in any case) are not paid
# search or display advertising and are left out of the fact table.
EXCLUDED_CAMPAIGN_TERMS = ("rko", "stream", "рко")

# Text removed from Google Analytics campaign names and dates before use.
GA_CAMPAIGN_SUFFIX = "-flayt"
GA_DATE_SUFFIX = " 00:00:00"

# Google Analytics rows count as paid traffic when source/medium contains this.
GA_PAID_MEDIUM = "google / cpc"

# Agency markup on Google spend: 1.2 x 1.1.
GA_MARKUP = Decimal("1.32")

# Campaigns about the pandemic are reported under their own product label.
PANDEMIC_CAMPAIGN_TERM = "koronavirus"
PANDEMIC_PRODUCT = "коронавирус"

# Product labels: unclassified, and branded search.
UNCLASSIFIED_PRODUCT = "НД"
BRANDED_PRODUCT = "Брендовые"

# Text written in place of a missing dimension value.
MISSING_TEXT = "0"

# Reports start at this date unless the caller chooses another floor.
DEFAULT_HISTORY_FROM = date(2020, 3, 1)

# Length of the trailing campaign period, in days.
TRAILING_DAYS = 7

# Traffic sources with a daily report of their own.
YANDEX_SOURCE = "yandex"
GOOGLE_SOURCE = "google"

"""The date ranges of the standard forecasting setup.

Features cover nine months before a cutoff, labels the month after it, and a forecast is
scored on the month after that. Closed ranges include both end days.
"""

from shopcast.functions.dates import DateRange

# Training snapshot: features up to the cutoff 2017-04-01, labels over the following month.
TRAIN_FEATURES = DateRange("2016-07-01", "2017-04-01")
TRAIN_LABELS = DateRange("2017-04-01", "2017-05-01")

# Scoring snapshot one month later; its users are forecast for May 2017.
SCORE_FEATURES = DateRange("2016-08-01", "2017-05-01")
FORECAST_MONTH = DateRange("2017-05-01", "2017-06-01")

# February 2017 with its end day excluded, used by the per-comment and per-type tables.
FEBRUARY = DateRange("2017-02-01", "2017-03-01", "left")

# Length of a forecast list.
FORECAST_LENGTH = 50_000

# The days that the feeds cover.
SHOP_HISTORY = DateRange("2016-05-01", "2017-05-31")

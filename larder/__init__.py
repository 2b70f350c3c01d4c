"""larder: Spark jobs that classify dormitory supplies and assess their risk.

The package turns raw interview sheets, hand-written samples, product catalog
lines, inventory uploads and a review log into typed features, curated
training sets, trained MLlib models, explained risk decisions and evaluation
reports. Every job is a DataFrame transformation that runs on a Spark cluster;
see README.md for the map of modules.
"""

__version__ = "0.1.0"

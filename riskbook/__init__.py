"""riskbook: Spark jobs for an equity-derivatives book.

The library answers four questions over four tables (products, deals,
sensitivity trades and index composition edges):

* look-through: the effective weight of every leaf share in every index,
  through any number of nesting levels;
* deal enrichment: the product, one-hop underlying and index constituents
  each deal refers to;
* delta netting: the net delta per trade and currency, attached to every
  curvature row of that trade and currency;
* optionality screen: the curvature rows of trade-currency groups that carry
  a material vega.

Everything is expressed with DataFrame operations so that Spark plans,
partitions and shuffles the work; see ``riskbook.plans`` for whole jobs.
"""

__version__ = "0.1.0"

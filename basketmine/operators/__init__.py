"""DataFrame-to-DataFrame transformations.

The operators share the following schemas, where an itemset is a sorted array without nulls or duplicates:

* baskets: ``basket_id`` (unique), ``items`` (an itemset, possibly empty) and any other columns
* candidates: distinct, non-empty ``itemset`` values
* frequent itemsets: ``itemset, freq, n_baskets, support``
* frequent pairs: ``item_a, item_b, freq, freq_a, freq_b, n_baskets``, with ``item_a < item_b``
* rules: ``antecedent, consequent, freq, antecedent_freq, consequent_freq, n_baskets, support,
  confidence, lift``

An operator that reads its input more than once materializes it first, so calling it triggers Spark
jobs. The mining operators also accept ``items`` arrays that are unsorted or contain nulls or duplicates.
"""

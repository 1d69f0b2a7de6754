"""Models: boosted-tree and logistic buyer classifiers, exact ridge and lasso fits."""

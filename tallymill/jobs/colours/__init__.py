"""Jobs that prepare colour-name votes and train classifiers on them."""

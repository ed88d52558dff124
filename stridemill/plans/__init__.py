"""Pipeline stages (preprocess, train, evaluate) and the experiments that rerun them."""

"""Club strength ratings and machine learning models built on the Gold tables."""

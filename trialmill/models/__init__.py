"""Statistical and machine learning models of why, when and whether trials stop."""

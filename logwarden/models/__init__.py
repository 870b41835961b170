"""MLlib recipes: featurizers, classifiers, voting, search and persistence."""

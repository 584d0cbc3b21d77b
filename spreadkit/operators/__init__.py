"""DataFrame operators: counting and layout, ordering, pairs and farthest pairs, hull, centers,
nearest places, sampling, diameters, selection and depots."""

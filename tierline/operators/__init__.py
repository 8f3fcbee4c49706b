"""Generic DataFrame operators for versioned data, independent of the customer and loan domains."""

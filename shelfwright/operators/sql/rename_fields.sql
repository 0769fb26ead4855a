SELECT line_no, title, description, availableQuantity, uri FROM mapped

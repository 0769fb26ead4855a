SELECT line_no, availability, availableQuantity FROM mapped

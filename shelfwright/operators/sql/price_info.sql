SELECT line_no, priceInfo FROM mapped

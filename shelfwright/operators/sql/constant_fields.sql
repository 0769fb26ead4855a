SELECT line_no, fulfillmentInfo, audience FROM mapped WHERE good

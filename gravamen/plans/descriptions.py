"""Descriptions of the warehouse's tables and columns, stored in the catalog."""

TABLE_DESCRIPTIONS = {
    "complaint_fact": "One row per delivery of a complaint, with the keys of its six dimensions.",
    "company_dimension": "One row per company, ignoring case and outer spaces.",
    "product_dimension": "One row per spelling of a product and sub-product.",
    "issue_dimension": "One row per spelling of an issue and sub-issue.",
    "geography_dimension": "One row per spelling of a state code.",
    "channel_dimension": "One row per spelling of a submission channel.",
    "date_dimension": "One row per day from the first to the last received date.",
    "company_risk": "Volume, timeliness and reach of each company.",
    "product_risk": "Volume, timeliness and reach of each product and sub-product.",
    "issue_risk": "Volume, timeliness and reach of each issue and sub-issue.",
    "geography_risk": "Volume, timeliness and reach of each state.",
    "monthly_trend": "Volume, growth, timeliness and reach of each month with complaints.",
    "company_risk_score": "Each company's risk score, its five components and its tier.",
    "narrative_mart": "Sentiment, topic and urgency of each complaint with a narrative.",
}

# Each column has the same meaning in every table that contains it.
COLUMN_DESCRIPTIONS = {
    "complaint_id": "The complaint's ID at its source; repeated if it was delivered again.",
    "company_key": "MD5 of the lower-cased company name.",
    "product_key": "MD5 of the lower-cased product and sub-product.",
    "issue_key": "MD5 of the lower-cased issue and sub-issue.",
    "geography_key": "MD5 of the lower-cased state code.",
    "submission_channel_key": "MD5 of the lower-cased submission channel.",
    "date_key": "The day as the number yyyyMMdd.",
    "received_date_key": "The day of receipt as the number yyyyMMdd.",
    "company": "The company's name as it stood when the narrative was scored.",
    "company_name": "The smallest spelling of the company's name.",
    "product": "The product as it stood when the narrative was scored.",
    "product_name": "The kind of financial product.",
    "sub_product_name": "The variety of the product, if one was given.",
    "issue_name": "What the complaint is about.",
    "sub_issue_name": "The detail of the issue, if one was given.",
    "state": "The consumer's state, as delivered.",
    "state_code": "The state's postal code, or UNKNOWN.",
    "zip_code": "The consumer's ZIP code, which may be partly masked.",
    "submitted_via": "How the complaint was submitted, as delivered.",
    "submission_channel": "How complaints were submitted, or UNKNOWN.",
    "company_response": "How the company closed the complaint, or that it is still open.",
    "company_public_response": "The company's optional public statement.",
    "complaint_narrative": "The consumer's own account of what happened.",
    "tags": "The special customer groups that the consumer belongs to.",
    "has_narrative": "Whether the complaint came with a narrative; null if unknown.",
    "narrative_flag": "1 if the complaint is known to have come with a narrative, else 0.",
    "is_timely_response": "Whether the company answered in time; null if unknown.",
    "timely_response_flag": "1 if the answer is known to have been in time, else 0.",
    "untimely_response_flag": "1 if the answer is known to have been late, else 0.",
    "received_at": "When the complaint was received.",
    "received_date": "The UTC day of receipt.",
    "received_month": "The first day of the UTC month of receipt.",
    "received_year": "The UTC year of receipt.",
    "received_month_number": "The UTC month of receipt, from 1 to 12.",
    "received_quarter": "The UTC quarter of receipt, from 1 to 4.",
    "sent_to_company_at": "When the complaint was passed to the company.",
    "sent_to_company_date": "The UTC day on which the complaint was passed on.",
    "days_to_send_to_company": "Calendar days from receipt to passing on; may be negative.",
    "source_file": "The file that delivered the row.",
    "ingested_at": "When the row was loaded.",
    "calendar_date": "The day itself.",
    "year": "The calendar year.",
    "quarter": "The quarter, from 1 to 4.",
    "month_number": "The month, from 1 to 12.",
    "month_name": "The month's English name.",
    "month_short_name": "The month's English name in three letters.",
    "month_start_date": "The first day of the month.",
    "week_of_year": "The ISO week.",
    "day_of_month": "The day's number in its month.",
    "day_name": "The weekday's English name.",
    "day_of_week_number": "The ISO weekday, from 1 for Monday to 7.",
    "is_weekend": "Whether the day is a Saturday or Sunday.",
    "complaint_count": "Complaint rows, repeated deliveries included.",
    "complaint_share_pct": "Percentage of all complaints in this table.",
    "previous_month_complaints": "Complaints in the nearest earlier month that has any.",
    "month_over_month_change": "Complaints gained on that earlier month.",
    "month_over_month_growth_pct": "That change as a percentage of the earlier month.",
    "timely_responses": "Complaints answered in time.",
    "untimely_responses": "Complaints answered late.",
    "timely_response_pct": "Percentage of all complaints that were answered in time.",
    "untimely_response_pct": "Percentage of all complaints that were answered late.",
    "distinct_companies": "Number of different companies involved.",
    "distinct_products": "Number of different product and sub-product pairs involved.",
    "distinct_issues": "Number of different issue and sub-issue pairs involved.",
    "distinct_states": "Number of different states involved, UNKNOWN being one.",
    "company_rank": "The company's rank by volume; ties share a rank and leave no gap.",
    "product_rank": "The product's rank by volume; ties share a rank and leave no gap.",
    "issue_rank": "The issue's rank by volume; ties share a rank and leave no gap.",
    "state_rank": "The state's rank by volume; ties share a rank and leave no gap.",
    "complaint_volume_score": "Complaints, scaled from 0 to 100 among all companies.",
    "product_exposure_score": "Different products, scaled from 0 to 100 among all companies.",
    "issue_exposure_score": "Different issues, scaled from 0 to 100 among all companies.",
    "geography_exposure_score": "Different states, scaled from 0 to 100 among all companies.",
    "response_risk_score": "The untimely rate, scaled from 0 to 100 among all companies.",
    "risk_score": "The weighted sum of the five component scores, from 0 to 100.",
    "risk_tier": "High from a score of 70, Medium from 40, else Low.",
    "topic_id": "The number of the narrative's main topic in its model.",
    "topic_name": "The topic's reviewed name, or else its keywords.",
    "topic_keywords": "The topic's heaviest terms.",
    "sentiment_score": "The narrative's tone, from -1 to 1.",
    "sentiment_label": "Negative, Neutral or Positive.",
    "negative_sentiment_flag": "1 if the tone is negative, else 0.",
    "neutral_sentiment_flag": "1 if the tone is neutral, else 0.",
    "positive_sentiment_flag": "1 if the tone is positive, else 0.",
    "urgency_flag": "1 if the narrative mentions an urgent matter, else 0.",
    "urgency_reason": "The kinds of urgent matter mentioned.",
    "narrative_word_count": "Words in the cleaned narrative.",
}
